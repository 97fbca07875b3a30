-- Typed rows of every line of qz_point.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.pointid') IS NULL OR trim(json_extract_string(line, '$.pointid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(line, '$.pointname') AS pointname,
  json_extract_string(line, '$.pointyear') AS pointyear,
  json_extract_string(line, '$.chapter') AS chapter,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.modifystatus') AS modifystatus,
  CASE WHEN json_extract_string(line, '$.excisenum') IS NULL OR trim(json_extract_string(line, '$.excisenum')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.excisenum') AS BIGINT) END AS excisenum,
  CASE WHEN json_extract_string(line, '$.pointlistid') IS NULL OR trim(json_extract_string(line, '$.pointlistid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.pointlistid') AS BIGINT) END AS pointlistid,
  CASE WHEN json_extract_string(line, '$.chapterid') IS NULL OR trim(json_extract_string(line, '$.chapterid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.chapterid') AS BIGINT) END AS chapterid,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.pointdescribe') AS pointdescribe,
  json_extract_string(line, '$.pointlevel') AS pointlevel,
  json_extract_string(line, '$.typelist') AS typelist,
  TRY_CAST(json_extract_string(line, '$.score') AS DECIMAL(4,1)) AS score,
  json_extract_string(line, '$.thought') AS thought,
  json_extract_string(line, '$.remid') AS remid,
  json_extract_string(line, '$.pointnamelist') AS pointnamelist,
  json_extract_string(line, '$.typelistids') AS typelistids,
  json_extract_string(line, '$.pointlist') AS pointlist,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_point.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
