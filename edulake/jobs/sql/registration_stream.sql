-- Registrations per platform over the whole registration topic.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value, arrival_ts FROM topic_messages WHERE topic = 'register_topic'
), r AS (
  SELECT arrival_ts,
    CASE string_split(regexp_replace(value, '\t+$', ''), chr(9))[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform
  FROM m WHERE len(string_split(regexp_replace(value, '\t+$', ''), chr(9))) = 3
)
SELECT platform, count(*)::BIGINT AS num FROM r GROUP BY platform
