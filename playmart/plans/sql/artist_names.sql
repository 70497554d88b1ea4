SELECT artist_id, min(artist_name) AS artist_name FROM song_records GROUP BY artist_id
