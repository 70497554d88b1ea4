SELECT * EXCLUDE (log_date), min(log_date) AS first_log_date, count(*) AS copies FROM listen_events GROUP BY ALL
