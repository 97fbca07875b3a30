-- Typed rows of every line of qz_point_question.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.pointid') IS NULL OR trim(json_extract_string(line, '$.pointid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(line, '$.questionid') IS NULL OR trim(json_extract_string(line, '$.questionid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END IS NULL OR trim(CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END) = '' THEN 0 ELSE TRY_CAST(CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END AS BIGINT) END AS questype,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_point_question.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
