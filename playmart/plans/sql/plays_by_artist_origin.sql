-- uses: plays
SELECT CASE WHEN on_earth THEN round(artist_latitude)::INTEGER END AS latitude,
       CASE WHEN on_earth THEN round(artist_longitude)::INTEGER END AS longitude,
       count(*) AS plays, count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS listeners
FROM (SELECT *, abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS on_earth FROM plays)
GROUP BY ALL
