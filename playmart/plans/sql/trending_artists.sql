-- uses: plays
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id))::INTEGER AS position,
       artist_id, count(*) AS plays
FROM (SELECT artist_id, time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM plays)
GROUP BY window_start, artist_id
QUALIFY position <= 5
