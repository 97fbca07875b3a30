-- Quiz answers of every day, score rounded half-up to one decimal.
SELECT COALESCE(userid, 0) AS userid, COALESCE(paperviewid, 0) AS paperviewid, COALESCE(chapterid, 0) AS chapterid,
  COALESCE(sitecourseid, 0) AS sitecourseid, COALESCE(questionid, 0) AS questionid, COALESCE(majorid, 0) AS majorid,
  useranswer, istrue, lasttime, opertype, COALESCE(paperid, 0) AS paperid, COALESCE(spendtime, 0) AS spendtime,
  TRY_CAST(score AS DECIMAL(4,1)) AS score, COALESCE(question_answer, 0) AS question_answer, dt, dn
FROM qz_answer_log
