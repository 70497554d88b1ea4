-- uses: plays, build_users, build_songs, build_artists, build_time
SELECT 'songplays' AS table_name, count(*) AS row_count, count(*) AS distinct_keys FROM plays
UNION ALL SELECT 'users', count(*), count(DISTINCT u_id) FROM build_users
UNION ALL SELECT 'songs', count(*), count(DISTINCT s_id) FROM build_songs
UNION ALL SELECT 'artists', count(*), count(DISTINCT a_id) FROM build_artists
UNION ALL SELECT 'time', count(*), count(DISTINCT t_start_time) FROM build_time
