-- uses: plays
WITH marked AS (SELECT *, log_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-07' AS stays FROM plays),
periods AS (
    SELECT unnest(['fact', 'daily']) AS source, start_time::DATE::TIMESTAMP AS period_start, NULL AS level,
           user_id, song_id, stays
    FROM marked
    UNION ALL SELECT 'hourly', date_trunc('hour', start_time), level, user_id, song_id, stays FROM marked
)
SELECT source, period_start, level, count(*) AS plays_before, count(*) FILTER (stays) AS plays,
       CASE source WHEN 'daily' THEN count(DISTINCT user_id) FILTER (stays) END AS listeners,
       CASE source WHEN 'hourly' THEN count(DISTINCT song_id) FILTER (stays) END AS unique_songs
FROM periods GROUP BY source, period_start, level
