-- uses: plays
SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) AS plays, count(DISTINCT song_id) AS unique_songs
FROM plays GROUP BY ALL
