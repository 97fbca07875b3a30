-- Typed rows of every line of qz_site_course.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.sitecourseid') IS NULL OR trim(json_extract_string(line, '$.sitecourseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.sitecourseid') AS BIGINT) END AS sitecourseid,
  CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(line, '$.sitecoursename') AS sitecoursename,
  json_extract_string(line, '$.coursechapter') AS coursechapter,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.helppaperstatus') AS helppaperstatus,
  json_extract_string(line, '$.servertype') AS servertype,
  CASE WHEN json_extract_string(line, '$.boardid') IS NULL OR trim(json_extract_string(line, '$.boardid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.boardid') AS BIGINT) END AS boardid,
  json_extract_string(line, '$.showstatus') AS showstatus,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_site_course.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
