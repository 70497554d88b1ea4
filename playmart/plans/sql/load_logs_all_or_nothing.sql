-- uses: log_objects, log_load_errors
SELECT file_path, count(o.line_no) AS records, count(reason) AS bad_records, min(e.line_no) AS first_bad_line,
       CASE WHEN count(reason) = 0 THEN count(o.line_no) ELSE 0 END AS loaded_rows
FROM log_lines
LEFT JOIN log_objects o USING (file_path, line_no)
LEFT JOIN log_load_errors e USING (file_path, line_no)
GROUP BY file_path
