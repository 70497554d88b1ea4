-- uses: plays, build_users
SELECT user_id, u_first_name || ' ' || u_last_name AS full_name, count(*) AS plays
FROM plays JOIN build_users ON user_id = u_id
GROUP BY ALL ORDER BY count(*) DESC, user_id LIMIT 5
