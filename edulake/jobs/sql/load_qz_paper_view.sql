-- Typed rows of every line of qz_paper_view.log that is a JSON object, all days.
SELECT
  CASE WHEN json_extract_string(line, '$.paperviewid') IS NULL OR trim(json_extract_string(line, '$.paperviewid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.paperviewid') AS BIGINT) END AS paperviewid,
  CASE WHEN json_extract_string(line, '$.paperid') IS NULL OR trim(json_extract_string(line, '$.paperid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.paperid') AS BIGINT) END AS paperid,
  json_extract_string(line, '$.paperviewname') AS paperviewname,
  json_extract_string(line, '$.paperparam') AS paperparam,
  json_extract_string(line, '$.openstatus') AS openstatus,
  json_extract_string(line, '$.explainurl') AS explainurl,
  json_extract_string(line, '$.iscontest') AS iscontest,
  json_extract_string(line, '$.contesttime') AS contesttime,
  json_extract_string(line, '$.conteststarttime') AS conteststarttime,
  json_extract_string(line, '$.contestendtime') AS contestendtime,
  json_extract_string(line, '$.contesttimelimit') AS contesttimelimit,
  CASE WHEN json_extract_string(line, '$.dayiid') IS NULL OR trim(json_extract_string(line, '$.dayiid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.dayiid') AS BIGINT) END AS dayiid,
  json_extract_string(line, '$.status') AS status,
  json_extract_string(line, '$.creator') AS creator,
  json_extract_string(line, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(line, '$.paperviewcatid') IS NULL OR trim(json_extract_string(line, '$.paperviewcatid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.paperviewcatid') AS BIGINT) END AS paperviewcatid,
  json_extract_string(line, '$.modifystatus') AS modifystatus,
  json_extract_string(line, '$.description') AS description,
  json_extract_string(line, '$.papertype') AS papertype,
  json_extract_string(line, '$.downurl') AS downurl,
  json_extract_string(line, '$.paperuse') AS paperuse,
  json_extract_string(line, '$.paperdifficult') AS paperdifficult,
  json_extract_string(line, '$.testreport') AS testreport,
  json_extract_string(line, '$.paperuseshow') AS paperuseshow,
  json_extract_string(line, '$.dt') AS dt,
  json_extract_string(line, '$.dn') AS dn
FROM log_lines
WHERE logname = 'qz_paper_view.log'
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
