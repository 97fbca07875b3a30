-- Load manifest of the newest cart day.
WITH lines AS (SELECT logname, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AS ok FROM log_lines WHERE logname IN ('sale_course.log') AND dt = (SELECT max(dt) FROM course_cart_log))
SELECT 'dwd_course_pay' AS target, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 0::BIGINT AS rows_rejected FROM course_pay_log WHERE dt = (SELECT max(dt) FROM course_cart_log)
UNION ALL
SELECT 'dwd_course_shopping_cart' AS target, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 0::BIGINT AS rows_rejected FROM course_cart_log WHERE dt = (SELECT max(dt) FROM course_cart_log)
UNION ALL
SELECT CASE logname WHEN 'sale_course.log' THEN 'dwd_sale_course' END AS target, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE ok)::BIGINT AS rows_written, count(*) FILTER (WHERE NOT ok)::BIGINT AS rows_rejected FROM lines GROUP BY logname
