WITH plays AS (SELECT * FROM (SELECT DISTINCT * FROM learn_play_log) WHERE pe > ps),
seconds AS (
  SELECT cwareid, videoid, second, count(DISTINCT uid) AS learners, count(*) AS plays
  FROM (SELECT cwareid, videoid, uid, unnest(range(CAST(ps AS BIGINT), CAST(pe AS BIGINT))) AS second FROM plays)
  GROUP BY ALL
),
stretches AS (
  SELECT *, second - row_number() OVER (PARTITION BY cwareid, videoid, learners, plays ORDER BY second) AS stretch
  FROM seconds
)
SELECT cwareid, videoid, min(second) AS from_second, max(second) + 1 AS to_second, learners, plays
FROM stretches
GROUP BY cwareid, videoid, learners, plays, stretch
