-- Typed rows of every line of qz_course.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(line, '$.majorid') IS NULL OR trim(json_extract_string(line, '$.majorid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(line, '$.coursename') AS coursename,
  json_extract_string(line, '$.coursechapter') AS coursechapter,
  CASE WHEN json_exists(line, '$.sequnece') THEN json_extract_string(line, '$.sequnece') ELSE json_extract_string(line, '$.sequence') END AS sequence,
  json_extract_string(line, '$.isadvc') AS isadvc,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.status') AS status,
  CASE WHEN json_extract_string(line, '$.chapterlistid') IS NULL OR trim(json_extract_string(line, '$.chapterlistid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  CASE WHEN json_extract_string(line, '$.pointlistid') IS NULL OR trim(json_extract_string(line, '$.pointlistid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.pointlistid') AS BIGINT) END AS pointlistid,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_course.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
