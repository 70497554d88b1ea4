-- Every event with every record it matches, before required values are checked.
SELECT make_timestamp(e.ts // 1000 * 1000000) AS start_time,
       e.ts, e.log_date, e.user_id, e.level, e.session_id, e.location, e.user_agent,
       e.length = r.duration AS is_exact,
       r.song_id, r.artist_id, r.title, round(r.duration)::BIGINT AS seconds, r.artist_latitude, r.artist_longitude
FROM listen_events e
JOIN song_records r ON e.artist = r.artist_name AND e.song = r.title AND round(e.length) = round(r.duration)
