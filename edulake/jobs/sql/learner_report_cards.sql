WITH answers AS (
SELECT DISTINCT * FROM (
SELECT COALESCE(userid, 0) AS userid, COALESCE(paperviewid, 0) AS paperviewid, COALESCE(chapterid, 0) AS chapterid,
  COALESCE(sitecourseid, 0) AS sitecourseid, COALESCE(questionid, 0) AS questionid, COALESCE(majorid, 0) AS majorid,
  useranswer, istrue, lasttime, opertype, COALESCE(paperid, 0) AS paperid, COALESCE(spendtime, 0) AS spendtime,
  TRY_CAST(score AS DECIMAL(4,1)) AS score, COALESCE(question_answer, 0) AS question_answer, dt, dn
FROM qz_answer_log
)),
cards AS (
  SELECT userid, paperviewid, dn, count(*) AS answers, sum(spendtime)::BIGINT AS spendtime, max(score) FILTER (score >= 0) AS best_score
  FROM answers WHERE paperviewid != 0 GROUP BY ALL
)
SELECT userid, paperviewid, answers, spendtime, best_score, best_score > 60 AS passed,
  CASE WHEN best_score IS NOT NULL THEN rank() OVER (PARTITION BY paperviewid, dn ORDER BY best_score DESC NULLS LAST) END AS place,
  count(best_score) OVER (PARTITION BY paperviewid, dn) AS learners, dn
FROM cards
