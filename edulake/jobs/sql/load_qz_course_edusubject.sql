-- Typed rows of every line of qz_course_edusubject.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.courseeduid') IS NULL OR trim(json_extract_string(line, '$.courseeduid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseeduid') AS BIGINT) END AS courseeduid,
  CASE WHEN json_extract_string(line, '$.edusubjectid') IS NULL OR trim(json_extract_string(line, '$.edusubjectid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.edusubjectid') AS BIGINT) END AS edusubjectid,
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(line, '$.majorid') IS NULL OR trim(json_extract_string(line, '$.majorid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_course_edusubject.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
