WITH visits AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, make_timestamp(ts * 1000)::DATE AS day
          FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
), dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM visits
)
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users
FROM dates LEFT JOIN visits ON day > activity_date - 28 AND day <= activity_date
GROUP BY activity_date
