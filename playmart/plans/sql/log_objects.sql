-- The non-blank log lines; object is null unless the line is exactly one JSON object.
SELECT file_path, line_no, line,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
FROM log_lines
WHERE regexp_matches(line, '\S')
