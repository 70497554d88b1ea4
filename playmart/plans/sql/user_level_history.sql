WITH numbered AS (
    SELECT user_id, ts, level,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY ts, session_id NULLS LAST, item_in_session NULLS LAST, level) AS n
    FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
), runs AS (
    SELECT user_id, level, min(n) AS first_n, make_timestamp(min(ts) * 1000) AS valid_from, count(*) AS events
    FROM (SELECT *, n - row_number() OVER (PARTITION BY user_id, level ORDER BY n) AS island FROM numbered)
    GROUP BY user_id, level, island
)
SELECT user_id, (row_number() OVER w)::INTEGER AS version, level, valid_from, lead(valid_from) OVER w AS valid_to, events
FROM runs
WINDOW w AS (PARTITION BY user_id ORDER BY first_n)
