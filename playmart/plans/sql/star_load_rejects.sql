-- uses: matched_pairs
-- A refused row is blamed on the first required column that it lacks.
WITH latest_sightings AS (
    SELECT * FROM listen_events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY (first_name || last_name || gender || level) IS NULL, ts DESC, session_id DESC, item_in_session DESC,
                 first_name DESC, last_name DESC, gender DESC, level DESC) = 1
), offered AS (
    SELECT 'songplays' AS table_name,
           CASE WHEN ts IS NULL THEN 'sp_start_time' WHEN user_id IS NULL THEN 'sp_user_id'
                WHEN level IS NULL THEN 'sp_level' WHEN song_id IS NULL THEN 'sp_song_id'
                WHEN artist_id IS NULL THEN 'sp_artist_id' WHEN session_id IS NULL THEN 'sp_session_id'
           END AS column_name
    FROM matched_pairs
    UNION ALL
    SELECT 'users', CASE WHEN first_name IS NULL THEN 'u_first_name' WHEN last_name IS NULL THEN 'u_last_name'
                         WHEN gender IS NULL THEN 'u_gender' WHEN level IS NULL THEN 'u_level' END
    FROM latest_sightings
    UNION ALL
    SELECT 'songs', CASE WHEN song_id IS NULL THEN 's_id' WHEN title IS NULL THEN 's_title'
                         WHEN artist_id IS NULL THEN 's_artist_id' WHEN year IS NULL THEN 's_year'
                         WHEN duration IS NULL THEN 's_duration' END
    FROM song_records
    UNION ALL
    SELECT 'artists', CASE WHEN artist_id IS NULL THEN 'a_id' WHEN artist_name IS NULL THEN 'a_name' END
    FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records)
    UNION ALL
    SELECT 'time', CASE WHEN ts IS NULL THEN 't_start_time' END FROM listen_events
)
SELECT table_name, 'missing' AS reason, column_name, count(*) AS rejected
FROM offered
WHERE column_name IS NOT NULL
GROUP BY ALL
