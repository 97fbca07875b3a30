-- Cart lines of every day: decimal prices, timestamp creation time.
SELECT courseid, orderid, coursename, TRY_CAST(discount AS DECIMAL(18,4)) AS discount,
  TRY_CAST(sellmoney AS DECIMAL(18,4)) AS sellmoney,
  TRY_STRPTIME(createtime, '%Y-%m-%d %H:%M:%S') AS createtime, dt, dn
FROM course_cart_log
