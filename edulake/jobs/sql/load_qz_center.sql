-- Typed rows of every line of qz_center.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.centerid') IS NULL OR trim(json_extract_string(line, '$.centerid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.centerid') AS BIGINT) END AS centerid,
  json_extract_string(line, '$.centername') AS centername,
  json_extract_string(line, '$.centeryear') AS centeryear,
  json_extract_string(line, '$.centertype') AS centertype,
  json_extract_string(line, '$.openstatus') AS openstatus,
  json_extract_string(line, '$.centerparam') AS centerparam,
  json_extract_string(line, '$.description') AS description,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.provideuser') AS provideuser,
  json_extract_string(line, '$.centerviewtype') AS centerviewtype,
  json_extract_string(line, '$.stage') AS stage,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_center.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
