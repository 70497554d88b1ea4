WITH starts AS (
    SELECT DISTINCT user_id, session_id, ts, artist, song, length FROM listen_events
    WHERE length > 0 AND NOT (user_id IS NULL OR session_id IS NULL OR ts IS NULL OR artist IS NULL OR song IS NULL)
), gaps AS (
    SELECT *, min(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
              - ts AS gap_ms
    FROM starts
)
SELECT artist, song, count(*) AS starts, count(gap_ms) AS timed,
       count(*) FILTER (gap_ms < length * 500) AS skips, skips / nullif(timed, 0) AS skip_rate,
       avg(least(gap_ms / 1000, length::DOUBLE)) FILTER (gap_ms IS NOT NULL) AS mean_heard_seconds
FROM gaps GROUP BY artist, song
