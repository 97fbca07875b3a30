-- Order payments of every day: decimal money, payment time from createitme first.
SELECT orderid, TRY_CAST(discount AS DECIMAL(18,4)) AS discount, TRY_CAST(paymoney AS DECIMAL(18,4)) AS paymoney,
  TRY_STRPTIME(COALESCE(createitme, createtime), '%Y-%m-%d %H:%M:%S') AS createtime, dt, dn
FROM course_pay_log
