-- Typed rows of every line of sale_course.log that is a JSON object, all days.
SELECT
  TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) AS courseid,
  json_extract_string(line, '$.coursename') AS coursename,
  json_extract_string(line, '$.status') AS status,
  TRY_CAST(json_extract_string(line, '$.pointlistid') AS BIGINT) AS pointlistid,
  TRY_CAST(json_extract_string(line, '$.majorid') AS BIGINT) AS majorid,
  TRY_CAST(json_extract_string(line, '$.chapterid') AS BIGINT) AS chapterid,
  json_extract_string(line, '$.chaptername') AS chaptername,
  TRY_CAST(json_extract_string(line, '$.edusubjectid') AS BIGINT) AS edusubjectid,
  json_extract_string(line, '$.edusubjectname') AS edusubjectname,
  TRY_CAST(json_extract_string(line, '$.teacherid') AS BIGINT) AS teacherid,
  json_extract_string(line, '$.teachername') AS teachername,
  json_extract_string(line, '$.coursemanager') AS coursemanager,
  TRY_CAST(json_extract_string(line, '$.money') AS DECIMAL(18,4)) AS money,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'sale_course.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
