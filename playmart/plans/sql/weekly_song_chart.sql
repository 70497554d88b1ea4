-- uses: plays
WITH ranked AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INTEGER AS position
    FROM plays GROUP BY week_start, song_id
)
SELECT c.week_start, c.position, c.song_id, c.plays, c.listeners, p.position AS previous_position
FROM ranked c LEFT JOIN ranked p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
WHERE c.position <= 10
