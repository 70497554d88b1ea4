-- uses: matched_pairs
WITH filled AS (
    SELECT 'songplays' AS table_name, count(*) AS candidates,
           ['sp_id', 'sp_start_time', 'sp_user_id', 'sp_level', 'sp_song_id', 'sp_artist_id', 'sp_session_id'] AS names,
           [count(*), count(ts), count(user_id), count(level), count(song_id), count(artist_id), count(session_id)] AS n
    FROM matched_pairs
    UNION ALL
    SELECT 'users', count(*), ['u_id', 'u_first_name', 'u_last_name', 'u_gender', 'u_level'],
           [count(user_id), count(first_name), count(last_name), count(gender), count(level)]
    FROM listen_events WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'songs', count(*), ['s_id', 's_title', 's_artist_id', 's_year', 's_duration'],
           [count(song_id), count(title), count(artist_id), count(year), count(duration)]
    FROM song_records
    UNION ALL
    SELECT 'artists', count(*), ['a_id', 'a_name'], [count(artist_id), count(artist_name)] FROM song_records
    UNION ALL
    SELECT 'time', count(*), ['t_start_time', 't_hour', 't_day', 't_week', 't_month', 't_year', 't_weekday'],
           repeat([count(ts)], 7)
    FROM listen_events
)
SELECT table_name, unnest(names) AS column_name, candidates, candidates - unnest(n) AS null_rows FROM filled
