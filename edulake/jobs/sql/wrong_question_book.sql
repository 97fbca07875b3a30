WITH answers AS (
SELECT DISTINCT * FROM (
SELECT COALESCE(userid, 0) AS userid, COALESCE(paperviewid, 0) AS paperviewid, COALESCE(chapterid, 0) AS chapterid,
  COALESCE(sitecourseid, 0) AS sitecourseid, COALESCE(questionid, 0) AS questionid, COALESCE(majorid, 0) AS majorid,
  useranswer, istrue, lasttime, opertype, COALESCE(paperid, 0) AS paperid, COALESCE(spendtime, 0) AS spendtime,
  TRY_CAST(score AS DECIMAL(4,1)) AS score, COALESCE(question_answer, 0) AS question_answer, dt, dn
FROM qz_answer_log
)),
links AS (
SELECT
  CASE WHEN json_extract_string(line, '$.pointid') IS NULL OR trim(json_extract_string(line, '$.pointid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(line, '$.questionid') IS NULL OR trim(json_extract_string(line, '$.questionid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END IS NULL OR trim(CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END) = '' THEN 0 ELSE TRY_CAST(CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END AS BIGINT) END AS questype,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_point_question.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
  AND log_lines.dt = (SELECT max(dt) FROM log_lines WHERE logname = 'qz_point_question.log')
),
points AS (SELECT questionid, dn, list_sort(list(DISTINCT pointid) FILTER (pointid IS NOT NULL)) AS pointids FROM links GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY userid, questionid, dn ORDER BY lasttime DESC NULLS LAST) AS place FROM answers WHERE questionid != 0
),
latest AS (
  SELECT userid, questionid, dn, max(lasttime) AS lasttime, count(*) AS attempts, count(*) FILTER (question_answer = 0) AS errcount
  FROM ranked GROUP BY ALL HAVING bool_or(place = 1 AND question_answer = 0)
)
SELECT userid, questionid, lasttime, attempts, errcount, coalesce(pointids, []) AS pointids, dn FROM latest LEFT JOIN points USING (questionid, dn)
