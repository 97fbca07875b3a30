-- Typed rows of every line of qz_chapter.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.chapterid') IS NULL OR trim(json_extract_string(line, '$.chapterid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(line, '$.chapterlistid') IS NULL OR trim(json_extract_string(line, '$.chapterlistid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(line, '$.chaptername') AS chaptername,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.showstatus') AS showstatus,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(line, '$.chapternum') IS NULL OR trim(json_extract_string(line, '$.chapternum')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapternum') AS BIGINT) END AS chapternum,
  CASE WHEN json_extract_string(line, '$.outchapterid') IS NULL OR trim(json_extract_string(line, '$.outchapterid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.outchapterid') AS BIGINT) END AS outchapterid,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_chapter.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
