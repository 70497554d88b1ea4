SELECT t AS t_start_time, hour(t)::SMALLINT AS t_hour, day(t)::SMALLINT AS t_day, week(t)::SMALLINT AS t_week,
       month(t)::SMALLINT AS t_month, year(t)::SMALLINT AS t_year, dayofweek(t)::SMALLINT AS t_weekday,
       CASE WHEN first_delivered < DATE '2025-03-01' THEN 1 ELSE 2 END AS load_no
FROM (SELECT make_timestamp(ts // 1000 * 1000000) AS t, min(log_date) AS first_delivered
      FROM listen_events WHERE ts IS NOT NULL GROUP BY t)
