-- uses: plays, build_users
WITH active AS (SELECT DISTINCT user_id FROM listen_events WHERE ts >= epoch_ms(TIMESTAMP '2025-02-01')),
owners AS (
    SELECT 'staging_events' AS table_name, user_id FROM listen_events
    UNION ALL SELECT 'songplays', user_id FROM plays
    UNION ALL SELECT 'users', u_id FROM build_users
)
SELECT name AS table_name, count(o.table_name) AS rows_before,
       count(o.table_name) FILTER (o.user_id IS NULL OR a.user_id IS NOT NULL) AS rows_after,
       count(DISTINCT o.user_id) AS users_before, count(DISTINCT a.user_id) AS users_after
FROM (VALUES ('staging_events'), ('songplays'), ('users')) t(name)
LEFT JOIN owners o ON name = o.table_name
LEFT JOIN active a ON o.user_id = a.user_id
GROUP BY name
