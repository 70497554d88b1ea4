-- uses: plays, build_users, build_songs, build_artists, build_time
WITH lookups AS (
    SELECT 'users' AS dimension, user_id::VARCHAR AS key, (SELECT count(*) FROM build_users WHERE u_id = user_id) AS n FROM plays
    UNION ALL SELECT 'songs', song_id, (SELECT count(*) FROM build_songs WHERE s_id = song_id) FROM plays
    UNION ALL SELECT 'artists', artist_id, (SELECT count(*) FROM build_artists WHERE a_id = artist_id) FROM plays
    UNION ALL SELECT 'time', start_time::VARCHAR, (SELECT count(*) FROM build_time WHERE t_start_time = start_time) FROM plays
)
SELECT dimension, count(key) AS plays, count(*) FILTER (n = 0) AS orphan_plays,
       count(DISTINCT key) FILTER (n = 0) AS orphan_keys, count(*) FILTER (n > 1) AS ambiguous_plays
FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) d(dimension) LEFT JOIN lookups USING (dimension)
GROUP BY dimension
