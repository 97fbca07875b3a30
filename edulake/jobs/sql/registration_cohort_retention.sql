WITH cohorts AS (SELECT coalesce(uid, 0) AS uid, dn, min(dt) AS cohort FROM member_log GROUP BY ALL),
studied AS (
  SELECT uid, c.dn, cohort, strptime(a.dt, '%Y%m%d')::DATE AS day
  FROM cohorts c JOIN qz_answer_log a ON coalesce(a.userid, 0) = uid AND a.dn = c.dn
  UNION
  SELECT c.uid, dn, cohort, make_timestamp(ts * 1000)::DATE FROM cohorts c JOIN learn_play_log p ON p.uid = c.uid
),
active AS (
  SELECT cohort, dn, date_diff('day', strptime(cohort, '%Y%m%d')::DATE, day) AS day_offset, count(*) AS active
  FROM studied GROUP BY ALL HAVING day_offset >= 0
),
sizes AS (SELECT cohort, dn, count(*) AS members FROM cohorts GROUP BY ALL),
every AS (
  SELECT * FROM active
  UNION ALL
  SELECT cohort, dn, 0, 0 FROM sizes ANTI JOIN (SELECT cohort, dn FROM active WHERE day_offset = 0) USING (cohort, dn)
)
SELECT cohort, day_offset, members, active,
  (((20000 * active + members) // (2 * members)) / 10000.0)::DECIMAL(5, 4) AS rate, dn
FROM every JOIN sizes USING (cohort, dn)
