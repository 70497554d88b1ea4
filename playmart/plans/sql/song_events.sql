-- The events that name a song, each with its number of matching records.
SELECT e.*,
       (SELECT count(*) FROM song_records r
        WHERE e.artist = r.artist_name AND e.song = r.title AND round(e.length) = round(r.duration)) AS matches
FROM listen_events e
WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
