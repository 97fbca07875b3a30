-- Load manifest of the newest answer day.
WITH lines AS (SELECT logname, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END AS ok FROM log_lines WHERE logname IN ('qz_website.log', 'qz_business.log', 'qz_major.log', 'qz_course.log', 'qz_course_edusubject.log', 'qz_chapter_list.log', 'qz_site_course.log', 'qz_chapter.log', 'qz_point.log', 'qz_point_question.log', 'qz_question.log', 'qz_question_type.log', 'qz_paper.log', 'qz_paper_view.log', 'qz_center_paper.log', 'qz_center.log') AND dt = (SELECT max(dt) FROM qz_answer_log))
SELECT 'qz_answer_log' AS logname, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 0::BIGINT AS rows_rejected FROM qz_answer_log WHERE dt = (SELECT max(dt) FROM qz_answer_log)
UNION ALL
SELECT CASE logname WHEN 'qz_website.log' THEN 'qz_website.log' WHEN 'qz_business.log' THEN 'qz_business.log' WHEN 'qz_major.log' THEN 'qz_major.log' WHEN 'qz_course.log' THEN 'qz_course.log' WHEN 'qz_course_edusubject.log' THEN 'qz_course_edusubject.log' WHEN 'qz_chapter_list.log' THEN 'qz_chapter_list.log' WHEN 'qz_site_course.log' THEN 'qz_site_course.log' WHEN 'qz_chapter.log' THEN 'qz_chapter.log' WHEN 'qz_point.log' THEN 'qz_point.log' WHEN 'qz_point_question.log' THEN 'qz_point_question.log' WHEN 'qz_question.log' THEN 'qz_question.log' WHEN 'qz_question_type.log' THEN 'qz_question_type.log' WHEN 'qz_paper.log' THEN 'qz_paper.log' WHEN 'qz_paper_view.log' THEN 'qz_paper_view.log' WHEN 'qz_center_paper.log' THEN 'qz_center_paper.log' WHEN 'qz_center.log' THEN 'qz_center.log' END AS logname, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE ok)::BIGINT AS rows_written, count(*) FILTER (WHERE NOT ok)::BIGINT AS rows_rejected FROM lines GROUP BY logname
