-- uses: plays
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week FROM plays)
), cells AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INTEGER AS week_no
    FROM weeks GROUP BY cohort_week
)
SELECT c.cohort_week, week_no, cohort_users, count(user_id) AS active_users, count(user_id) / cohort_users AS retention
FROM cells c LEFT JOIN weeks w ON w.cohort_week = c.cohort_week AND w.week = c.cohort_week + 7 * week_no
GROUP BY c.cohort_week, week_no, cohort_users
