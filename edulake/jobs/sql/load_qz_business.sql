-- Typed rows of every line of qz_business.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.businessid') IS NULL OR trim(json_extract_string(line, '$.businessid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.businessid') AS BIGINT) END AS businessid,
  json_extract_string(line, '$.businessname') AS businessname,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_business.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
