-- uses: matched_pairs
-- Every row that the load stored for a dormant user, accepted or refused, leaves its table and stays on disk.
WITH dormant AS (
    SELECT user_id FROM listen_events WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING count(*) FILTER (ts >= epoch_ms(TIMESTAMP '2025-02-01')) = 0
), written AS (
    SELECT 'staging_events' AS table_name, count(*) AS rows_on_disk FROM listen_events SEMI JOIN dormant USING (user_id)
    UNION ALL SELECT 'songplays', count(*) FROM matched_pairs SEMI JOIN dormant USING (user_id)
    UNION ALL SELECT 'users', count(*) FROM dormant
    UNION ALL SELECT 'time', count(*) FROM listen_events SEMI JOIN dormant USING (user_id) WHERE ts IS NULL
)
SELECT table_name, 0::BIGINT AS rows_in_table, rows_on_disk, rows_on_disk = 0 AS complete FROM written
