WITH limits(table_name, column_name, byte_limit) AS (
    VALUES ('listen_events', 'auth', 10), ('listen_events', 'gender', 6), ('listen_events', 'level', 6),
           ('listen_events', 'method', 6), ('listen_events', 'page', 20), ('listen_events', 'artist', 256),
           ('listen_events', 'first_name', 256), ('listen_events', 'last_name', 256),
           ('listen_events', 'location', 256), ('listen_events', 'song', 256), ('listen_events', 'user_agent', 256),
           ('song_records', 'artist_id', 20), ('song_records', 'song_id', 25), ('song_records', 'artist_location', 256),
           ('song_records', 'artist_name', 256), ('song_records', 'title', 256)
), texts AS (
    SELECT column_name, value FROM listen_events
    UNPIVOT (value FOR column_name IN (auth, gender, level, method, page, artist, first_name, last_name, location,
                                       song, user_agent))
    UNION ALL
    SELECT column_name, value FROM song_records
    UNPIVOT (value FOR column_name IN (artist_id, song_id, artist_location, artist_name, title))
)
SELECT table_name, column_name, byte_limit, count(*) FILTER (strlen(value) > byte_limit) AS too_long,
       max(strlen(value))::INTEGER AS max_bytes
FROM limits LEFT JOIN texts USING (column_name)
GROUP BY ALL
