-- Quiz topic messages with six tab-separated fields whose first three are integers.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM topic_messages WHERE topic = 'qz_log'
), f AS (
  SELECT kafka_partition, kafka_offset, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM m
)
SELECT kafka_partition, kafka_offset, CAST(f[1] AS BIGINT) AS userid, CAST(f[2] AS BIGINT) AS courseid,
  CAST(f[3] AS BIGINT) AS pointid, f[4] AS questionid, f[5] AS istrue, f[6] AS createtime
FROM f
WHERE len(f) = 6 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+')
