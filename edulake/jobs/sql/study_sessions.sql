WITH activity AS (
  SELECT uid, ts AS began, greatest(ts, coalesce(te, ts)) AS ended, cwareid || '/' || videoid AS video FROM (SELECT DISTINCT * FROM learn_play_log)
  UNION ALL
  SELECT userid, epoch_ms(answered), epoch_ms(answered), NULL
  FROM (SELECT userid, try_strptime(lasttime, '%Y-%m-%d %H:%M:%S') AS answered FROM (SELECT DISTINCT * FROM qz_answer_log)) WHERE answered IS NOT NULL
),
ordered AS (
  SELECT *, began - max(ended) OVER (PARTITION BY uid ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1800000 AS fresh FROM activity
),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY uid ORDER BY began) AS session FROM ordered)
SELECT uid, make_timestamp(min(began) * 1000) AS session_start, make_timestamp(max(ended) * 1000) AS session_end,
  count(video) AS plays, count(*) - count(video) AS answers, count(DISTINCT video) AS videos
FROM numbered GROUP BY uid, session
