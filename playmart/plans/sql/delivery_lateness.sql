SELECT log_date, count(*) AS events, count(*) FILTER (delay IS NULL) AS undated,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week, count(*) FILTER (delay > 7) AS later,
       count(DISTINCT delay) FILTER (delay > 0) AS dates_reopened, max(delay)::INTEGER AS max_days_late
FROM (SELECT log_date, log_date - make_timestamp(ts * 1000)::DATE AS delay FROM listen_events)
GROUP BY log_date
