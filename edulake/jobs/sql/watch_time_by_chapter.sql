-- Wall-clock watch seconds per chapterid.
WITH plays AS (
  SELECT uid AS userid, cwareid, videoid, chapterid, edutypeid, subjectid, sourceType, ts, te,
    COALESCE(ps, 0) AS ps, COALESCE(pe, 0) AS pe, CAST(trunc((te - ts) / 1000) AS BIGINT) AS wall
  FROM learn_play_log WHERE ts IS NOT NULL AND te IS NOT NULL
)
SELECT chapterid, sum(wall)::BIGINT AS totaltime FROM plays GROUP BY chapterid
