-- uses: plays
SELECT date_trunc('hour', start_time) AS hour_start, count(DISTINCT song_id) AS unique_songs, count(*) AS plays
FROM plays GROUP BY ALL
