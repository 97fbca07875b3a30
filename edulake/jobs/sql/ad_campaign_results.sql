WITH ads AS (
SELECT
  CASE WHEN json_extract_string(line, '$.adid') IS NULL OR trim(json_extract_string(line, '$.adid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.adid') AS BIGINT) END AS adid,
  json_extract_string(line, '$.adname') AS adname,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'ad.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
firsts AS (SELECT uid, dn, min(dt) AS dt FROM member_log GROUP BY ALL),
members AS (SELECT uid, dn, min(ad_id) AS ad_id FROM member_log JOIN firsts USING (uid, dn, dt) GROUP BY ALL),
paid AS (SELECT uid, dn, sum(TRY_CAST(paymoney AS DECIMAL(18, 4))) AS revenue, bool_or(TRY_CAST(paymoney AS DECIMAL(18, 4)) > 0) AS payer FROM member_pay_log GROUP BY ALL),
results AS (
  SELECT ad_id, dn, count(*) AS members,
    count(*) FILTER ((uid, dn) IN (SELECT (userid, dn) FROM qz_answer_log) OR uid IN (SELECT uid FROM learn_play_log)) AS learners,
    count(*) FILTER (payer) AS payers, coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
  FROM members LEFT JOIN paid USING (uid, dn) GROUP BY ALL
)
SELECT ad_id, (SELECT min(adname) FROM ads WHERE adid = ad_id AND ads.dn = results.dn) AS adname, members, learners, payers, revenue,
  (((200 * (revenue * 10000)::HUGEINT + 10000 * members) // (20000 * members)) / 100.0)::DECIMAL(18, 2) AS revenue_per_member, dn
FROM results
