-- Load manifest of the newest member-log day.
WITH lines AS (SELECT logname, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AS ok FROM log_lines WHERE logname IN ('vip_level.log', 'website.log', 'ad.log'))
SELECT 'dwd_member' AS target, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 0::BIGINT AS rows_rejected FROM member_log WHERE dt = (SELECT max(dt) FROM member_log)
UNION ALL
SELECT 'dwd_member_regtype' AS target, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 0::BIGINT AS rows_rejected FROM member_regtype_log WHERE dt = (SELECT max(dt) FROM member_log)
UNION ALL
SELECT 'dwd_pcentermempaymoney' AS target, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 0::BIGINT AS rows_rejected FROM member_pay_log WHERE dt = (SELECT max(dt) FROM member_log)
UNION ALL
SELECT CASE logname WHEN 'vip_level.log' THEN 'dwd_vip_level' WHEN 'website.log' THEN 'dwd_base_website' WHEN 'ad.log' THEN 'dwd_base_ad' END AS target, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE ok)::BIGINT AS rows_written, count(*) FILTER (WHERE NOT ok)::BIGINT AS rows_rejected FROM lines GROUP BY logname
