-- The lines of qz_point.log, published as messages of qz_point_topic.
SELECT 'qz_point_topic' AS topic, line AS value FROM log_lines WHERE logname = 'qz_point.log'
