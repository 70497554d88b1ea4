-- uses: plays
SELECT window_id, count(DISTINCT artist_id) AS unique_artists, count(artist_id) AS plays
FROM report_windows w LEFT JOIN plays p ON p.start_time >= w.start_time AND p.start_time < w.end_time
GROUP BY window_id
