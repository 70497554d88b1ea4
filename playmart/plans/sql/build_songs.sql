SELECT song_id AS s_id, title AS s_title, artist_id AS s_artist_id, year::INTEGER AS s_year,
       round(duration)::DECIMAL(18, 0) AS s_duration
FROM song_records
WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL AND duration IS NOT NULL
