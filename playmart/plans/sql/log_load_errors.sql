-- uses: log_objects, log_values
SELECT file_path, line_no, NULL::VARCHAR AS column_name, 'malformed' AS reason, line
FROM log_objects WHERE object IS NULL
UNION ALL
SELECT file_path, line_no, arg_min(column_name, ordinal), arg_min(reason, ordinal), line
FROM log_values JOIN log_objects USING (file_path, line_no)
WHERE reason IS NOT NULL
GROUP BY file_path, line_no, line
