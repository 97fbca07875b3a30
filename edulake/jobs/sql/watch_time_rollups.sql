-- Watch seconds per value of five dimensions in one long result.
WITH plays AS (
  SELECT uid AS userid, cwareid, videoid, chapterid, edutypeid, subjectid, sourceType, ts, te,
    COALESCE(ps, 0) AS ps, COALESCE(pe, 0) AS pe, CAST(trunc((te - ts) / 1000) AS BIGINT) AS wall
  FROM learn_play_log WHERE ts IS NOT NULL AND te IS NOT NULL
)
SELECT 'chapterid' AS dimension, CAST(chapterid AS VARCHAR) AS key_value, sum(wall)::BIGINT AS totaltime FROM plays GROUP BY 2
UNION ALL
SELECT 'cwareid' AS dimension, CAST(cwareid AS VARCHAR) AS key_value, sum(wall)::BIGINT AS totaltime FROM plays GROUP BY 2
UNION ALL
SELECT 'edutypeid' AS dimension, CAST(edutypeid AS VARCHAR) AS key_value, sum(wall)::BIGINT AS totaltime FROM plays GROUP BY 2
UNION ALL
SELECT 'sourceType' AS dimension, CAST(sourceType AS VARCHAR) AS key_value, sum(wall)::BIGINT AS totaltime FROM plays GROUP BY 2
UNION ALL
SELECT 'subjectid' AS dimension, CAST(subjectid AS VARCHAR) AS key_value, sum(wall)::BIGINT AS totaltime FROM plays GROUP BY 2
