-- The newest answer day's chapter dimension.
WITH day AS (SELECT (SELECT max(dt) FROM qz_answer_log) AS d),
chapter AS (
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
  WHERE logname = 'qz_chapter.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
chapter_list AS (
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
  WHERE logname = 'qz_chapter_list.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
point AS (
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
  WHERE logname = 'qz_point.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
point_question AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.pointid') IS NULL OR trim(json_extract_string(line, '$.pointid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.pointid') AS BIGINT) END AS pointid,
    CASE WHEN json_extract_string(line, '$.questionid') IS NULL OR trim(json_extract_string(line, '$.questionid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.questionid') AS BIGINT) END AS questionid,
    CASE WHEN CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END IS NULL OR trim(CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END) = '' THEN 0 ELSE TRY_CAST(CASE WHEN json_exists(line, '$.questtype') THEN json_extract_string(line, '$.questtype') ELSE json_extract_string(line, '$.questype') END AS BIGINT) END AS questype,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_point_question.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
site_course AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.sitecourseid') IS NULL OR trim(json_extract_string(line, '$.sitecourseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.sitecourseid') AS BIGINT) END AS sitecourseid,
    CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
    CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
    json_extract_string(line, '$.sitecoursename') AS sitecoursename,
    json_extract_string(line, '$.coursechapter') AS coursechapter,
    json_extract_string(line, '$.sequence') AS sequence,
    json_extract_string(line, '$.status') AS status,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.helppaperstatus') AS helppaperstatus,
    json_extract_string(line, '$.servertype') AS servertype,
    CASE WHEN json_extract_string(line, '$.boardid') IS NULL OR trim(json_extract_string(line, '$.boardid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.boardid') AS BIGINT) END AS boardid,
    json_extract_string(line, '$.showstatus') AS showstatus,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_site_course.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
course AS (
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
  WHERE logname = 'qz_course.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
course_edusubject AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.courseeduid') IS NULL OR trim(json_extract_string(line, '$.courseeduid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseeduid') AS BIGINT) END AS courseeduid,
    CASE WHEN json_extract_string(line, '$.edusubjectid') IS NULL OR trim(json_extract_string(line, '$.edusubjectid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.edusubjectid') AS BIGINT) END AS edusubjectid,
    CASE WHEN json_extract_string(line, '$.courseid') IS NULL OR trim(json_extract_string(line, '$.courseid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.courseid') AS BIGINT) END AS courseid,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    CASE WHEN json_extract_string(line, '$.majorid') IS NULL OR trim(json_extract_string(line, '$.majorid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.majorid') AS BIGINT) END AS majorid,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_course_edusubject.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
major AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.majorid') IS NULL OR trim(json_extract_string(line, '$.majorid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.majorid') AS BIGINT) END AS majorid,
    CASE WHEN json_extract_string(line, '$.businessid') IS NULL OR trim(json_extract_string(line, '$.businessid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.businessid') AS BIGINT) END AS businessid,
    CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
    json_extract_string(line, '$.majorname') AS majorname,
    json_extract_string(line, '$.shortname') AS shortname,
    json_extract_string(line, '$.status') AS status,
    json_extract_string(line, '$.sequence') AS sequence,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.columm_sitetype') AS columm_sitetype,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_major.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
qz_website AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
    json_extract_string(line, '$.sitename') AS sitename,
    json_extract_string(line, '$.domain') AS domain,
    json_extract_string(line, '$.sequence') AS sequence,
    json_extract_string(line, '$.multicastserver') AS multicastserver,
    json_extract_string(line, '$.templateserver') AS templateserver,
    json_extract_string(line, '$.status') AS status,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.multicastgateway') AS multicastgateway,
    json_extract_string(line, '$.multicastport') AS multicastport,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_website.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
business AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.businessid') IS NULL OR trim(json_extract_string(line, '$.businessid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.businessid') AS BIGINT) END AS businessid,
    json_extract_string(line, '$.businessname') AS businessname,
    json_extract_string(line, '$.sequence') AS sequence,
    json_extract_string(line, '$.status') AS status,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_business.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
paper_view AS (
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
  WHERE logname = 'qz_paper_view.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
center_paper AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.paperviewid') IS NULL OR trim(json_extract_string(line, '$.paperviewid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.paperviewid') AS BIGINT) END AS paperviewid,
    CASE WHEN json_extract_string(line, '$.centerid') IS NULL OR trim(json_extract_string(line, '$.centerid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.centerid') AS BIGINT) END AS centerid,
    json_extract_string(line, '$.openstatus') AS openstatus,
    json_extract_string(line, '$.sequence') AS sequence,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_center_paper.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
center AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.centerid') IS NULL OR trim(json_extract_string(line, '$.centerid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.centerid') AS BIGINT) END AS centerid,
    json_extract_string(line, '$.centername') AS centername,
    json_extract_string(line, '$.centeryear') AS centeryear,
    json_extract_string(line, '$.centertype') AS centertype,
    json_extract_string(line, '$.openstatus') AS openstatus,
    json_extract_string(line, '$.centerparam') AS centerparam,
    json_extract_string(line, '$.description') AS description,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.sequence') AS sequence,
    json_extract_string(line, '$.provideuser') AS provideuser,
    json_extract_string(line, '$.centerviewtype') AS centerviewtype,
    json_extract_string(line, '$.stage') AS stage,
    json_extract_string(line, '$.dt') AS dt,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'qz_center.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
paper AS (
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
  WHERE logname = 'qz_paper.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
question AS (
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
  WHERE logname = 'qz_question.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
question_type AS (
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
  WHERE logname = 'qz_question_type.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AND dt = (SELECT d FROM day)
),
dim_chapter AS (
  SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.status,
    c.creator AS chapter_creator, c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum,
    cl.chapterallnum, c.outchapterid, cl.chapterlistname, p.pointid, q.questionid, q.questype, p.pointname,
    p.pointyear, p.chapter, p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist,
    p.score AS point_score, p.thought, p.remid, p.pointnamelist, p.typelistids, p.pointlist,
    (SELECT d FROM day) AS dt, c.dn
  FROM chapter c
  JOIN chapter_list cl ON c.chapterlistid = cl.chapterlistid AND c.dn = cl.dn
  JOIN point p ON c.chapterid = p.chapterid AND c.dn = p.dn
  JOIN point_question q ON p.pointid = q.pointid AND p.dn = q.dn
)
SELECT * FROM dim_chapter
