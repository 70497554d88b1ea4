WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS opens
    FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended, count(*) AS events,
       count(*) FILTER (artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL) AS song_events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
GROUP BY user_id, session_no
