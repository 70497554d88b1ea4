SELECT artist_id AS a_id, artist_name AS a_name, artist_location AS a_location,
       TRY_CAST(round(artist_latitude) AS DECIMAL(10, 0)) AS a_latitude,
       TRY_CAST(round(artist_longitude) AS DECIMAL(10, 0)) AS a_longitude
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records)
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
