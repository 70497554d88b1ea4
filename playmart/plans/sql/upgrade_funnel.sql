WITH visits AS (SELECT DISTINCT user_id, page, ts FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
chains AS (
    SELECT a.user_id, date_trunc('week', make_timestamp(a.ts * 1000))::DATE AS entry_week,
           [0, b.ts - a.ts, c.ts - a.ts, d.ts - a.ts] AS spans
    FROM (FROM visits WHERE page = 'Play') a
    ASOF LEFT JOIN (FROM visits WHERE page = 'Advert') b ON a.user_id = b.user_id AND a.ts < b.ts
    ASOF LEFT JOIN (FROM visits WHERE page = 'Upgrade') c ON a.user_id = c.user_id AND b.ts < c.ts
    ASOF LEFT JOIN (FROM visits WHERE page = 'Confirm Upgrade') d ON a.user_id = d.user_id AND c.ts < d.ts
), shortest AS (
    SELECT entry_week, step_no, min(spans[step_no]) FILTER (spans[step_no] <= 604800000) AS span
    FROM chains, unnest([1, 2, 3, 4]) AS steps(step_no) GROUP BY entry_week, step_no, user_id
)
SELECT entry_week, step_no, ['Play', 'Advert', 'Upgrade', 'Confirm Upgrade'][step_no] AS page, count(span) AS users,
       count(span) / count(*) AS conversion, list(span ORDER BY span NULLS LAST)[(count(span) + 1) // 2] AS median_ms
FROM shortest GROUP BY entry_week, step_no
