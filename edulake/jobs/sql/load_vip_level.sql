-- Typed rows of every line of vip_level.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR trim(json_extract_string(line, '$.vip_id')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS BIGINT) END AS vip_id,
  json_extract_string(line, '$.vip_level') AS vip_level,
  json_extract_string(line, '$.start_time') AS start_time,
  json_extract_string(line, '$.end_time') AS end_time,
  json_extract_string(line, '$.last_modify_time') AS last_modify_time,
  json_extract_string(line, '$.max_free') AS max_free,
  json_extract_string(line, '$.min_free') AS min_free,
  json_extract_string(line, '$.next_level') AS next_level,
  json_extract_string(line, '$.operator') AS operator,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'vip_level.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
