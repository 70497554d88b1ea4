SELECT DISTINCT * EXCLUDE (log_date) FROM listen_events
