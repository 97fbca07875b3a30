-- Registrations per platform in 60 s windows starting every 6 s of arrival time.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value, arrival_ts FROM topic_messages WHERE topic = 'register_topic'
), r AS (
  SELECT arrival_ts,
    CASE string_split(regexp_replace(value, '\t+$', ''), chr(9))[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform
  FROM m WHERE len(string_split(regexp_replace(value, '\t+$', ''), chr(9))) = 3
)
SELECT w.start AS window_start, w.start + INTERVAL 60 SECOND AS window_end, platform, count(*)::BIGINT AS num
FROM (SELECT platform, unnest(list_transform(range(0, 10), lambda i: {'start': make_timestamp(
        (CAST(floor(epoch_us(arrival_ts) / 6000000) AS BIGINT) - i) * 6000000)})) AS w FROM r)
GROUP BY w.start, platform
