-- uses: build_songs
SELECT s_id, s_title, s_duration, count(*) AS copies, count(DISTINCT (s_artist_id, s_year)) AS versions
FROM build_songs GROUP BY ALL HAVING count(*) > 1
