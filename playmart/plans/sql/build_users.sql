-- uses: current_users
SELECT * EXCLUDE (last_ts) FROM current_users
