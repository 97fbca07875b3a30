-- Typed rows of every line of website.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(line, '$.sitename') AS sitename,
  json_extract_string(line, '$.siteurl') AS siteurl,
  CASE WHEN json_extract_string(line, '$.delete') IS NULL OR trim(json_extract_string(line, '$.delete')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.delete') AS BIGINT) END AS delete,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'website.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
