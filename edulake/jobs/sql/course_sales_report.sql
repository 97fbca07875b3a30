WITH courses AS (
  SELECT DISTINCT dt, json_extract_string(line, '$.dn') AS dn,
    TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) AS courseid,
    TRY_CAST(json_extract_string(line, '$.teacherid') AS BIGINT) AS teacher,
    TRY_CAST(json_extract_string(line, '$.edusubjectid') AS BIGINT) AS subject
  FROM log_lines
  WHERE logname = 'sale_course.log'
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
lines AS (
  SELECT row_number() OVER () AS line, c.*, coalesce(TRY_CAST(sellmoney AS DECIMAL(18, 4)), 0) AS value_sold,
    EXISTS (SELECT 1 FROM course_pay_log p WHERE p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn) AS paid
  FROM (SELECT DISTINCT * FROM course_cart_log) c
),
every AS (
  SELECT 'course' AS dimension, courseid AS value, line, orderid, paid, value_sold, dt, dn FROM lines
  UNION ALL
  SELECT 'teacher', c.teacher, line, orderid, paid, value_sold, l.dt, l.dn
  FROM lines l LEFT JOIN (SELECT DISTINCT courseid, dt, dn, teacher FROM courses WHERE teacher IS NOT NULL) c
    ON l.courseid = c.courseid AND l.dt = c.dt AND l.dn = c.dn
  UNION ALL
  SELECT 'subject', c.subject, line, orderid, paid, value_sold, l.dt, l.dn
  FROM lines l LEFT JOIN (SELECT DISTINCT courseid, dt, dn, subject FROM courses WHERE subject IS NOT NULL) c
    ON l.courseid = c.courseid AND l.dt = c.dt AND l.dn = c.dn
),
report AS (
  SELECT dimension, value, dt, dn, count(DISTINCT orderid) AS orders, count(DISTINCT orderid) FILTER (WHERE paid) AS paid_orders,
    coalesce(sum(value_sold) FILTER (WHERE paid), 0)::DECIMAL(28, 4) AS sold
  FROM every GROUP BY dimension, value, dt, dn
)
SELECT dimension, value, orders, paid_orders,
  (((20000 * paid_orders + orders) // (2 * orders)) / 10000.0)::DECIMAL(5, 4) AS paid_rate, sold,
  row_number() OVER (PARTITION BY dimension, dt, dn ORDER BY sold DESC, value ASC NULLS LAST) AS sales_rank, dt, dn
FROM report
