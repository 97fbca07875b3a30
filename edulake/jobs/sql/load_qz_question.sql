-- Typed rows of every line of qz_question.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.questionid') IS NULL OR trim(json_extract_string(line, '$.questionid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(line, '$.parentid') IS NULL OR trim(json_extract_string(line, '$.parentid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.parentid') AS BIGINT) END AS parentid,
  CASE WHEN json_extract_string(line, '$.questypeid') IS NULL OR trim(json_extract_string(line, '$.questypeid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.questypeid') AS BIGINT) END AS questypeid,
  CASE WHEN json_extract_string(line, '$.quesviewtype') IS NULL OR trim(json_extract_string(line, '$.quesviewtype')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.quesviewtype') AS BIGINT) END AS quesviewtype,
  json_extract_string(line, '$.content') AS content,
  json_extract_string(line, '$.answer') AS answer,
  json_extract_string(line, '$.analysis') AS analysis,
  json_extract_string(line, '$.limitminute') AS limitminute,
  CASE WHEN json_extract_string(line, '$.score') IS NULL OR trim(json_extract_string(line, '$.score')) = '' THEN 0.0::DECIMAL(4,1) ELSE TRY_CAST(json_extract_string(line, '$.score') AS DECIMAL(4,1)) END AS score,
  CASE WHEN json_extract_string(line, '$.splitscore') IS NULL OR trim(json_extract_string(line, '$.splitscore')) = '' THEN 0.0::DECIMAL(4,1) ELSE TRY_CAST(json_extract_string(line, '$.splitscore') AS DECIMAL(4,1)) END AS splitscore,
  json_extract_string(line, '$.status') AS status,
  CASE WHEN json_extract_string(line, '$.optnum') IS NULL OR trim(json_extract_string(line, '$.optnum')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.optnum') AS BIGINT) END AS optnum,
  json_extract_string(line, '$.lecture') AS lecture,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.modifystatus') AS modifystatus,
  json_extract_string(line, '$.attanswer') AS attanswer,
  json_extract_string(line, '$.questag') AS questag,
  json_extract_string(line, '$.vanalysisaddr') AS vanalysisaddr,
  json_extract_string(line, '$.difficulty') AS difficulty,
  json_extract_string(line, '$.quesskill') AS quesskill,
  json_extract_string(line, '$.vdeoaddr') AS vdeoaddr,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_question.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
