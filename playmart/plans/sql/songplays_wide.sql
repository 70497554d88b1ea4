-- uses: plays, build_users, artist_names
SELECT start_time, user_id, u_first_name || ' ' || u_last_name AS full_name, level, u_level AS current_level,
       song_id, t.title, artist_id, artist_name,
       year(start_time)::SMALLINT AS year, month(start_time)::SMALLINT AS month,
       hour(start_time)::SMALLINT AS hour, dayofweek(start_time)::SMALLINT AS weekday
FROM plays
LEFT JOIN build_users ON user_id = u_id
JOIN (SELECT song_id, min(title) AS title FROM song_records GROUP BY song_id) t USING (song_id)
JOIN artist_names USING (artist_id)
