-- uses: matched_pairs
WITH latest AS (
    SELECT * FROM listen_events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, session_id DESC, item_in_session DESC, first_name DESC, last_name DESC, gender DESC, level DESC
    ) = 1
), candidates AS (
    -- A comparison with a missing value is null, and so not sound.
    SELECT 1 AS place, ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND strlen(level) <= 6
           AND strlen(song_id) <= 25 AND strlen(artist_id) <= 25
           AND strlen(coalesce(location, '')) <= 256 AND strlen(coalesce(user_agent, '')) <= 256 AS sound
    FROM matched_pairs
    UNION ALL SELECT 2, strlen(first_name) <= 256 AND strlen(last_name) <= 256 AND strlen(gender) <= 6 AND strlen(level) <= 6
    FROM latest
    UNION ALL SELECT 3, strlen(song_id) <= 25 AND strlen(title) <= 256 AND strlen(artist_id) <= 25
                        AND year IS NOT NULL AND duration IS NOT NULL
    FROM song_records
    UNION ALL SELECT 4, strlen(artist_id) <= 25 AND strlen(artist_name) <= 256 AND strlen(coalesce(artist_location, '')) <= 256
    FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records)
    UNION ALL SELECT 5, second IS NOT NULL FROM (SELECT DISTINCT ts // 1000 AS second FROM listen_events)
), counts AS (
    SELECT place, table_name, count(*) FILTER (sound) AS good, count(candidates.place) - good AS bad
    FROM (VALUES (1, 'songplays'), (2, 'users'), (3, 'songs'), (4, 'artists'), (5, 'time')) t(place, table_name)
    LEFT JOIN candidates USING (place)
    GROUP BY place, table_name
), stopped AS (SELECT *, coalesce(min(place) FILTER (bad > 0) OVER (), 6) AS stop FROM counts)
SELECT 1 AS run_no, table_name, good AS offered, 0::BIGINT AS bad_rows, 'committed' AS status, good AS row_count FROM counts
UNION ALL SELECT 2, table_name, good + bad, bad,
                 CASE WHEN place < stop THEN 'committed' WHEN place = stop THEN 'refused' ELSE 'skipped' END,
                 CASE WHEN place < stop THEN 2 * good ELSE good END
FROM stopped
