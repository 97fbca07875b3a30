-- Typed rows of every line of qz_question_type.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.quesviewtype') IS NULL OR trim(json_extract_string(line, '$.quesviewtype')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.quesviewtype') AS BIGINT) END AS quesviewtype,
  json_extract_string(line, '$.viewtypename') AS viewtypename,
  CASE WHEN json_extract_string(line, '$.questypeid') IS NULL OR trim(json_extract_string(line, '$.questypeid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.questypeid') AS BIGINT) END AS questypeid,
  json_extract_string(line, '$.description') AS description,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.papertypename') AS papertypename,
  json_extract_string(line, '$.sequence') AS sequence,
  json_extract_string(line, '$.remark') AS remark,
  json_extract_string(line, '$.splitscoretype') AS splitscoretype,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_question_type.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
