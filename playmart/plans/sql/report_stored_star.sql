-- uses: plays, build_songs, unique_songs_per_hour, unique_artists_in_window, top_artist_in_window
SELECT 'songs_per_hour' AS report, hour_start, NULL::BIGINT AS window_id, NULL::VARCHAR AS title,
       NULL::VARCHAR AS artist_id, NULL::VARCHAR AS artist_name, NULL::SMALLINT AS peak_hour, unique_songs AS value
FROM unique_songs_per_hour
UNION ALL SELECT 'artists_in_window', NULL, window_id, NULL, NULL, NULL, NULL, unique_artists FROM unique_artists_in_window
UNION ALL SELECT 'top_artist', NULL, window_id, NULL, artist_id, artist_name, NULL, plays FROM top_artist_in_window
UNION ALL (
    SELECT 'title_peak', NULL, NULL, s_title, NULL, NULL, hour(start_time)::SMALLINT AS peak_hour, count(*)
    FROM plays JOIN (SELECT DISTINCT s_id, s_title FROM build_songs) ON song_id = s_id
    GROUP BY s_title, peak_hour
    QUALIFY row_number() OVER (PARTITION BY s_title ORDER BY count(*) DESC, peak_hour) = 1
)
