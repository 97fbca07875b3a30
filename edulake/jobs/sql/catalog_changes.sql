WITH ids(logname, id_key) AS (VALUES
  ('qz_website.log', 'siteid'), ('qz_business.log', 'businessid'), ('qz_major.log', 'majorid'), ('qz_course.log', 'courseid'), ('sale_course.log', 'courseid'),
  ('qz_course_edusubject.log', 'courseeduid'), ('qz_chapter_list.log', 'chapterlistid'), ('qz_site_course.log', 'sitecourseid'), ('qz_chapter.log', 'chapterid'),
  ('qz_point.log', 'pointid'), ('qz_question.log', 'questionid'), ('qz_question_type.log', 'questypeid'), ('qz_paper.log', 'paperid'),
  ('qz_paper_view.log', 'paperviewid'), ('qz_center.log', 'centerid')),
lines AS (SELECT logname, dt, line, id_key FROM log_lines JOIN ids USING (logname)),
days AS (SELECT logname, dt, lag(dt) OVER (PARTITION BY logname ORDER BY dt) AS earlier FROM (SELECT DISTINCT logname, dt FROM lines)),
fields AS (
  SELECT logname, dt, line, id_key, json_extract_string(line, '$.' || id_key) AS id, json_extract_string(line, '$.dn') AS dn, unnest(json_keys(line)) AS field
  FROM lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
snapshots AS (
  SELECT logname, dt, id, dn, field, list_sort(list(DISTINCT json_extract_string(line, '$."' || field || '"'))) AS found
  FROM fields
  WHERE trim(id) != '' AND field NOT IN (id_key, 'dt', 'dn') AND json_extract_string(line, '$."' || field || '"') IS NOT NULL
  GROUP BY ALL
),
new AS (SELECT s.* FROM snapshots s JOIN days USING (logname, dt) WHERE earlier IS NOT NULL),
old AS (SELECT s.logname, d.dt, id, dn, field, found FROM snapshots s JOIN days d ON s.logname = d.logname AND s.dt = d.earlier)
SELECT coalesce(n.logname, o.logname) AS logname, coalesce(n.id, o.id) AS id, coalesce(n.field, o.field) AS field,
  coalesce(o.found, []) AS old_values, coalesce(n.found, []) AS new_values, coalesce(n.dt, o.dt) AS dt, coalesce(n.dn, o.dn) AS dn
FROM new n FULL JOIN old o
  ON n.logname = o.logname AND n.dt = o.dt AND n.id = o.id AND n.field = o.field AND coalesce('=' || n.dn, '') = coalesce('=' || o.dn, '')
WHERE n.found IS DISTINCT FROM o.found
