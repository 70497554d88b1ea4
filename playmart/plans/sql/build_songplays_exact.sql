-- uses: plays
SELECT start_time AS sp_start_time, user_id AS sp_user_id, level AS sp_level, song_id AS sp_song_id,
       artist_id AS sp_artist_id, session_id AS sp_session_id, location AS sp_location, user_agent AS sp_user_agent
FROM plays
WHERE is_exact
