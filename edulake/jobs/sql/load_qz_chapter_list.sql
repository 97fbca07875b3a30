-- Typed rows of every line of qz_chapter_list.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.chapterlistid') IS NULL OR trim(json_extract_string(line, '$.chapterlistid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(line, '$.chapterlistname') AS chapterlistname,
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(line, '$.chapterallnum') IS NULL OR trim(json_extract_string(line, '$.chapterallnum')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterallnum') AS BIGINT) END AS chapterallnum,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_chapter_list.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
