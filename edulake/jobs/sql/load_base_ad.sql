-- Typed rows of every line of ad.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.adid') IS NULL OR trim(json_extract_string(line, '$.adid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.adid') AS BIGINT) END AS adid,
  json_extract_string(line, '$.adname') AS adname,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'ad.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
