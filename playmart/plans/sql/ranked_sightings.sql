-- A user's complete events; recency 1 is the latest.
SELECT log_date, user_id AS u_id, first_name AS u_first_name, last_name AS u_last_name, gender AS u_gender,
       level AS u_level, ts AS last_ts,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST, item_in_session DESC NULLS LAST,
                                   first_name DESC, last_name DESC, gender DESC, level DESC) AS recency
FROM listen_events
WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL
  AND level IS NOT NULL
