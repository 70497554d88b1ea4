-- uses: plays, rematch_late_songs, upsert_songs, build_artists, stage_events, stage_songs
WITH events AS (
    SELECT * FROM listen_events UNION ALL BY NAME SELECT * FROM stage_events
), catalogue AS (
    SELECT * FROM song_records UNION ALL BY NAME SELECT * FROM stage_songs
), all_plays AS (
    SELECT 1 FROM plays
    UNION ALL SELECT 1 FROM rematch_late_songs
    UNION ALL SELECT 1 FROM stage_events JOIN catalogue ON artist = artist_name AND song = title AND length = round(duration)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL AND session_id IS NOT NULL
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
), new_artists AS (
    SELECT artist_id AS a_id, artist_name, artist_location, TRY_CAST(round(artist_latitude) AS DECIMAL(10, 0)),
           TRY_CAST(round(artist_longitude) AS DECIMAL(10, 0))
    FROM stage_songs WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    EXCEPT SELECT * FROM build_artists
)
SELECT 'songplays' AS table_name, count(*) AS row_count, count(*) AS distinct_keys FROM all_plays
UNION ALL SELECT 'users', count(DISTINCT user_id), count(DISTINCT user_id) FROM events
          WHERE (first_name || last_name || gender || level) IS NOT NULL
UNION ALL SELECT 'songs', count(*), count(*) FROM upsert_songs
UNION ALL SELECT 'artists', count(*), count(DISTINCT a_id)
          FROM (SELECT a_id FROM build_artists UNION ALL SELECT a_id FROM new_artists)
UNION ALL SELECT 'time', count(DISTINCT ts // 1000), count(DISTINCT ts // 1000) FROM events
