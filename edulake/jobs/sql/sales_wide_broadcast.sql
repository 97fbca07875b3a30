-- The wide sales table of the newest cart day (any join strategy gives these rows).
WITH day AS (SELECT (SELECT max(dt) FROM course_cart_log) AS d),
course AS (
  SELECT
    TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) AS courseid,
    json_extract_string(line, '$.coursename') AS coursename,
    json_extract_string(line, '$.status') AS status,
    TRY_CAST(json_extract_string(line, '$.pointlistid') AS BIGINT) AS pointlistid,
    TRY_CAST(json_extract_string(line, '$.majorid') AS BIGINT) AS majorid,
    TRY_CAST(json_extract_string(line, '$.chapterid') AS BIGINT) AS chapterid,
    json_extract_string(line, '$.chaptername') AS chaptername,
    TRY_CAST(json_extract_string(line, '$.edusubjectid') AS BIGINT) AS edusubjectid,
    json_extract_string(line, '$.edusubjectname') AS edusubjectname,
    TRY_CAST(json_extract_string(line, '$.teacherid') AS BIGINT) AS teacherid,
    json_extract_string(line, '$.teachername') AS teachername,
    json_extract_string(line, '$.coursemanager') AS coursemanager,
    TRY_CAST(json_extract_string(line, '$.money') AS DECIMAL(18,4)) AS money,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'sale_course.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
cart AS (SELECT courseid, orderid, TRY_CAST(discount AS DECIMAL(18,4)) AS cart_discount,
           TRY_CAST(sellmoney AS DECIMAL(18,4)) AS sellmoney,
           TRY_STRPTIME(createtime, '%Y-%m-%d %H:%M:%S') AS cart_createtime, dt, dn
         FROM course_cart_log WHERE dt = (SELECT d FROM day)),
pay AS (SELECT orderid, dn, TRY_CAST(discount AS DECIMAL(18,4)) AS pay_discount,
          TRY_CAST(paymoney AS DECIMAL(18,4)) AS paymoney,
          TRY_STRPTIME(COALESCE(createitme, createtime), '%Y-%m-%d %H:%M:%S') AS pay_createtime
        FROM course_pay_log WHERE dt = (SELECT d FROM day))
SELECT c.courseid, s.coursename, s.status, s.pointlistid, s.majorid, s.chapterid, s.chaptername, s.edusubjectid,
  s.edusubjectname, s.teacherid, s.teachername, s.coursemanager, s.money, c.orderid, c.cart_discount, c.sellmoney,
  c.cart_createtime, p.pay_discount, p.paymoney, p.pay_createtime, c.dt, c.dn
FROM cart c
LEFT JOIN course s ON c.courseid = s.courseid AND c.dn = s.dn
LEFT JOIN pay p ON c.orderid = p.orderid AND c.dn = p.dn
