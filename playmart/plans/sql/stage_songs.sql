WITH objects AS (
    SELECT file_path, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS o FROM song_files
), texts AS (
    SELECT file_path, o ->> 'artist_id' AS artist_id, o ->> 'artist_location' AS artist_location,
           o ->> 'artist_name' AS artist_name, o ->> 'song_id' AS song_id, o ->> 'title' AS title,
           nullif(o ->> 'num_songs', '') AS n, nullif(o ->> 'artist_latitude', '') AS lat,
           nullif(o ->> 'artist_longitude', '') AS lon, nullif(o ->> 'duration', '') AS d, nullif(o ->> 'year', '') AS y
    FROM objects WHERE o IS NOT NULL
)
SELECT file_path, TRY_CAST(n AS SMALLINT) AS num_songs, artist_id, TRY_CAST(lat AS DOUBLE) AS artist_latitude,
       TRY_CAST(lon AS DOUBLE) AS artist_longitude, artist_location, artist_name, song_id, title,
       TRY_CAST(d AS DECIMAL(18, 0)) AS duration, TRY_CAST(y AS SMALLINT) AS year
FROM texts
WHERE (n IS NULL OR num_songs = TRY_CAST(n AS DOUBLE)) AND (y IS NULL OR year = TRY_CAST(y AS DOUBLE))
  AND (lat IS NULL OR isfinite(artist_latitude)) AND (lon IS NULL OR isfinite(artist_longitude))
  AND (d IS NULL OR duration IS NOT NULL)
  AND coalesce(strlen(artist_id), 0) <= 20 AND coalesce(strlen(song_id), 0) <= 25
  AND greatest(strlen(artist_location), strlen(artist_name), strlen(title), 0) <= 256
