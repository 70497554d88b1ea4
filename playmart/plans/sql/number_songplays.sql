-- uses: songplays
SELECT row_number() OVER (ORDER BY sp_start_time, sp_user_id, sp_session_id, sp_song_id, sp_level, sp_artist_id,
                                   sp_location NULLS LAST, sp_user_agent NULLS LAST) - 1 AS sp_id,
       *
FROM songplays
