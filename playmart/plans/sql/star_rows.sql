-- uses: songplays, build_users, build_songs, build_artists, build_time
-- Every row of the star schema, without play ids, as its key and its whole content.
SELECT 'songplays' AS table_name, sp_start_time AS start_time, sp_user_id AS user_id, sp_session_id AS session_id,
       NULL::VARCHAR AS catalogue_id, to_json(songplays)::VARCHAR AS content
FROM songplays
UNION ALL SELECT 'users', NULL, u_id, NULL, NULL, to_json(build_users)::VARCHAR FROM build_users
UNION ALL SELECT 'songs', NULL, NULL, NULL, s_id, to_json(build_songs)::VARCHAR FROM build_songs
UNION ALL SELECT 'artists', NULL, NULL, NULL, a_id, to_json(build_artists)::VARCHAR FROM build_artists
UNION ALL SELECT 'time', t_start_time, NULL, NULL, NULL, to_json(build_time)::VARCHAR FROM build_time
