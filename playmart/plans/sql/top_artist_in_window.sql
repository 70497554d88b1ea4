-- uses: plays, artist_names
SELECT window_id, artist_id, artist_name, count(*) AS plays
FROM report_windows w
JOIN plays p ON p.start_time >= w.start_time AND p.start_time < w.end_time
JOIN artist_names USING (artist_id)
GROUP BY window_id, artist_id, artist_name
QUALIFY row_number() OVER (PARTITION BY window_id ORDER BY count(*) DESC, artist_id) = 1
