-- uses: plays
SELECT start_time::DATE AS play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (log_date < DATE '2025-03-01') AS plays_before, max(log_date) >= DATE '2025-03-01' AS rewritten
FROM plays GROUP BY play_date
