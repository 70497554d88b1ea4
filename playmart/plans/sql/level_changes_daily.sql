WITH changes AS (
    SELECT user_id, ts, level FROM listen_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
    QUALIFY level <> lag(level) OVER (PARTITION BY user_id
                                      ORDER BY ts, session_id NULLS LAST, item_in_session NULLS LAST, level)
)
SELECT make_timestamp(ts * 1000)::DATE AS change_date, count(*) FILTER (level = 'paid') AS upgrades,
       count(*) FILTER (level = 'free') AS downgrades, count(DISTINCT user_id) AS users,
       upgrades - downgrades AS net_change
FROM changes GROUP BY change_date
