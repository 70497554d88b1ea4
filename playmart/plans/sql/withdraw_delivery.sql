-- uses: plays, build_users
WITH remaining AS (SELECT * FROM listen_events WHERE log_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'),
remaining_users AS (
    SELECT user_id, first_name, last_name, gender, level FROM remaining
    WHERE NOT (user_id IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL OR level IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, session_id DESC, item_in_session DESC, first_name DESC, last_name DESC, gender DESC, level DESC
    ) = 1
)
SELECT 'staging_events' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM remaining) AS rows_after,
       0::BIGINT AS rows_changed
FROM listen_events
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (log_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'), 0
FROM plays
UNION ALL SELECT 'users', count(*), (SELECT count(*) FROM remaining_users),
                 (SELECT count(*) FROM (SELECT * FROM remaining_users EXCEPT SELECT * FROM build_users))
FROM build_users
UNION ALL SELECT 'time', count(DISTINCT ts // 1000), (SELECT count(DISTINCT ts // 1000) FROM remaining), 0
FROM listen_events
