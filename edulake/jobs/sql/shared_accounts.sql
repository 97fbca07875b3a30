WITH plays AS (
  SELECT DISTINCT uid, upper(trim(sourceType)) AS device, ts, te FROM learn_play_log WHERE te > ts AND trim(sourceType) != ''
),
moments AS (SELECT uid, ts AS began FROM plays UNION SELECT uid, te FROM plays),
stretches AS (SELECT uid, began, lead(began) OVER (PARTITION BY uid ORDER BY began) AS ended FROM moments),
shared AS (
  SELECT s.uid, began, ended, list(DISTINCT device) AS devices
  FROM stretches s JOIN plays p ON p.uid = s.uid AND ts <= began AND te >= ended
  GROUP BY ALL HAVING count(DISTINCT device) > 1
),
marked AS (SELECT *, coalesce(lag(ended) OVER (PARTITION BY uid ORDER BY began) != began, true) AS fresh FROM shared)
SELECT uid, sum(ended - began)::BIGINT AS shared_ms, count(*) FILTER (fresh) AS episodes, min(began) AS first_ts, max(ended) AS last_ts,
  list_sort(list_distinct(flatten(list(devices)))) AS devices
FROM marked GROUP BY uid
