-- uses: plays
-- A folder is rewritten only if it loses a row.
SELECT table_name, day::VARCHAR AS folder, count(*) AS rows_before,
       count(*) FILTER (log_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-07') AS rows_after,
       CASE WHEN rows_after < rows_before THEN rows_after ELSE 0 END AS rows_rewritten
FROM (
    SELECT 'staging_events' AS table_name, log_date AS day, log_date FROM listen_events
    UNION ALL SELECT 'songplays', start_time::DATE, log_date FROM plays
)
GROUP BY table_name, day
