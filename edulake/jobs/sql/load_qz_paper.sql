-- Typed rows of every line of qz_paper.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.paperid') IS NULL OR trim(json_extract_string(line, '$.paperid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.paperid') AS BIGINT) END AS paperid,
  CASE WHEN json_extract_string(line, '$.papercatid') IS NULL OR trim(json_extract_string(line, '$.papercatid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.papercatid') AS BIGINT) END AS papercatid,
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(line, '$.paperyear') AS paperyear,
  json_extract_string(line, '$.chapter') AS chapter,
  json_extract_string(line, '$.suitnum') AS suitnum,
  json_extract_string(line, '$.papername') AS papername,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  TRY_CAST(json_extract_string(line, '$.totalscore') AS DECIMAL(4,1)) AS totalscore,
  CASE WHEN json_extract_string(line, '$.chapterid') IS NULL OR trim(json_extract_string(line, '$.chapterid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(line, '$.chapterlistid') IS NULL OR trim(json_extract_string(line, '$.chapterlistid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_paper.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
