-- uses: song_events
SELECT artist, song, count(*) AS events, count(DISTINCT user_id) AS listeners,
       CASE WHEN EXISTS (SELECT 1 FROM song_records WHERE artist_name = artist AND title = song) THEN 'length'
            WHEN EXISTS (SELECT 1 FROM song_records WHERE artist_name = artist) THEN 'title'
            ELSE 'artist' END AS reason
FROM song_events WHERE matches = 0 GROUP BY artist, song
