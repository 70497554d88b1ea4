SELECT * FROM main.listen_events WHERE log_date < DATE '2025-03-01'
