SELECT user_id, session_id, make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       max(ts) - min(ts) AS duration_ms, count(*) AS events,
       count(*) FILTER (artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL) AS song_events,
       first(level ORDER BY ts, item_in_session NULLS LAST, level) FILTER (level IS NOT NULL) AS first_level,
       last(level ORDER BY ts, item_in_session NULLS LAST, level) FILTER (level IS NOT NULL) AS last_level
FROM listen_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, session_id
