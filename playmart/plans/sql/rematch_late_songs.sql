-- uses: song_events, stage_songs
SELECT make_timestamp(ts // 1000 * 1000000) AS sp_start_time, user_id AS sp_user_id, level AS sp_level,
       song_id AS sp_song_id, artist_id AS sp_artist_id, session_id AS sp_session_id, location AS sp_location,
       user_agent AS sp_user_agent
FROM song_events JOIN stage_songs ON artist = artist_name AND song = title AND round(length) = duration
WHERE matches = 0 AND ts IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL AND session_id IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL
