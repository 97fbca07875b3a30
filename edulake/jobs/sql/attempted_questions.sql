-- Distinct attempted questions per learner, course and knowledge point.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value, arrival_ts FROM topic_messages WHERE topic = 'qz_log'
), f AS (
  SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f, arrival_ts FROM m
), a AS (
  SELECT CAST(f[1] AS BIGINT) AS userid, CAST(f[2] AS BIGINT) AS courseid, CAST(f[3] AS BIGINT) AS pointid,
    f[4] AS questionid, f[5] AS istrue, f[6] AS createtime
  FROM f
  WHERE len(f) = 6 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
    AND regexp_full_match(f[3], '-?[0-9]+')
), s AS (
  SELECT userid, courseid, pointid, count(*)::BIGINT AS qz_sum, count(DISTINCT questionid)::BIGINT AS qz_count,
    count(*) FILTER (WHERE istrue = '1')::BIGINT AS qz_istrue, min(createtime) AS createtime, max(createtime) AS updatetime,
    list_sort(list_distinct(list(questionid))) AS questionids
  FROM a GROUP BY userid, courseid, pointid
)
SELECT userid, courseid, pointid, questionids, createtime, updatetime FROM s
