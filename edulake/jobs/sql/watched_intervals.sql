-- Merged watched ranges per learner, courseware and video.
WITH plays AS (
  SELECT uid AS userid, cwareid, videoid, chapterid, edutypeid, subjectid, sourceType, ts, te,
    COALESCE(ps, 0) AS ps, COALESCE(pe, 0) AS pe, CAST(trunc((te - ts) / 1000) AS BIGINT) AS wall
  FROM learn_play_log WHERE ts IS NOT NULL AND te IS NOT NULL
),
pairs AS (
  SELECT userid, cwareid, videoid, ps, pe, arg_min(wall, {'ts': ts, 'te': te}) AS first_wall
  FROM plays WHERE pe > ps GROUP BY userid, cwareid, videoid, ps, pe
),
ordered AS (
  SELECT *, max(pe) OVER (PARTITION BY userid, cwareid, videoid ORDER BY ps, pe
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pe
  FROM pairs
),
scored AS (
  SELECT *, greatest(0, pe - greatest(ps, COALESCE(prev_pe, ps))) AS new FROM ordered
)
SELECT k.userid, k.cwareid, k.videoid,
  COALESCE(i.play_interval, []::STRUCT(ps BIGINT, pe BIGINT)[]) AS play_interval
FROM (SELECT DISTINCT userid, cwareid, videoid FROM plays) k
LEFT JOIN (
  SELECT userid, cwareid, videoid, list({'ps': ps, 'pe': pe} ORDER BY ps) AS play_interval
  FROM (SELECT userid, cwareid, videoid, island, min(ps) AS ps, max(pe) AS pe
        FROM (SELECT *, sum(CASE WHEN prev_pe IS NULL OR ps > prev_pe THEN 1 ELSE 0 END)
                     OVER (PARTITION BY userid, cwareid, videoid ORDER BY ps, pe ROWS UNBOUNDED PRECEDING) AS island
              FROM scored)
        GROUP BY 1, 2, 3, 4)
  GROUP BY 1, 2, 3) i
USING (userid, cwareid, videoid)
