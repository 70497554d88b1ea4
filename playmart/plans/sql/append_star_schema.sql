-- uses: load_star_schema
-- The second run sees every staged row twice: twice the songs, and four times the pairs.
WITH first_run AS (
    SELECT table_name, row_count FROM load_star_schema
    UNION ALL SELECT 'staging_events', count(*) FROM listen_events
    UNION ALL SELECT 'staging_songs', count(*) FROM song_records
), runs AS (
    SELECT 1 AS run_no, table_name, row_count FROM first_run
    UNION ALL
    SELECT 2, table_name, row_count * CASE table_name WHEN 'songplays' THEN 5 WHEN 'songs' THEN 3 ELSE 2 END
    FROM first_run
)
SELECT *, CASE WHEN table_name = 'songplays' THEN row_count END AS distinct_ids FROM runs
