-- Watch, effective and newly covered seconds per learner, courseware and video.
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
SELECT t.userid, t.cwareid, t.videoid, t.totaltime::BIGINT AS totaltime,
  COALESCE(c.effecttime, 0)::BIGINT AS effecttime, COALESCE(c.completetime, 0)::BIGINT AS completetime
FROM (SELECT userid, cwareid, videoid, sum(wall) AS totaltime FROM plays GROUP BY 1, 2, 3) t
LEFT JOIN (SELECT userid, cwareid, videoid,
             sum(CAST(trunc(first_wall * new / (pe - ps)) AS BIGINT)) AS effecttime, sum(new) AS completetime
           FROM scored GROUP BY 1, 2, 3) c
USING (userid, cwareid, videoid)
