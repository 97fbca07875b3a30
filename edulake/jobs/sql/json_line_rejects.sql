-- Every raw line that is not a JSON object (trailing commas rejected too).
SELECT logname, dt, line
FROM log_lines
WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END)
