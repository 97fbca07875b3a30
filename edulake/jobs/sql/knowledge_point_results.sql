WITH objects AS (
  SELECT logname, dt, line FROM log_lines
  WHERE logname IN ('qz_point.log', 'qz_point_question.log')
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
ids AS (
  SELECT logname, dt, json_extract_string(line, '$.dn') AS dn,
    TRY_CAST(coalesce(nullif(trim(json_extract_string(line, '$.pointid')), ''), '0') AS BIGINT) AS pointid,
    TRY_CAST(coalesce(nullif(trim(json_extract_string(line, '$.chapterid')), ''), '0') AS BIGINT) AS chapterid,
    TRY_CAST(coalesce(nullif(trim(json_extract_string(line, '$.questionid')), ''), '0') AS BIGINT) AS questionid
  FROM objects
),
triples AS (
  SELECT DISTINCT p.pointid, p.chapterid, l.questionid, p.dt, p.dn
  FROM ids p JOIN ids l ON p.pointid = l.pointid AND p.dt = l.dt AND p.dn = l.dn
  WHERE p.logname = 'qz_point.log' AND l.logname = 'qz_point_question.log'
),
totals AS (
  SELECT pointid, a.dt, a.dn, count(*) AS answers, count(DISTINCT coalesce(userid, 0)) AS learners,
    count(*) FILTER (WHERE coalesce(question_answer, 0) = 0) AS errcount,
    count(*) FILTER (WHERE question_answer = 1) AS rightcount
  FROM qz_answer_log a JOIN triples t
    ON coalesce(a.chapterid, 0) = t.chapterid AND coalesce(a.questionid, 0) = t.questionid AND a.dt = t.dt AND a.dn = t.dn
  GROUP BY ALL
)
SELECT pointid, answers, learners, errcount, rightcount,
  CASE WHEN errcount + rightcount > 0
    THEN (((200 * errcount + errcount + rightcount) // (2 * (errcount + rightcount))) / 100.0)::DECIMAL(4, 2) END AS rate,
  dt, dn
FROM totals
