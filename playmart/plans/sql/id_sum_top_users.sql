-- uses: plays, build_users
SELECT u_first_name || ' ' || u_last_name AS full_name, sum(user_id)::DECIMAL(38, 0) AS id_sum
FROM plays JOIN build_users ON user_id = u_id
GROUP BY ALL ORDER BY id_sum DESC, full_name LIMIT 5
