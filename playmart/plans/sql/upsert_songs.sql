-- uses: build_songs, stage_songs
WITH sides AS (
    SELECT false AS is_delivered, * FROM build_songs
    UNION ALL
    SELECT true, song_id, title, artist_id, year, duration FROM stage_songs
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL AND duration IS NOT NULL
), best AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (PARTITION BY is_delivered, s_id
                               ORDER BY s_year DESC, s_duration DESC, s_title DESC, s_artist_id DESC) = 1
)
SELECT n.* EXCLUDE (is_delivered),
       CASE WHEN o.s_id IS NULL THEN 'inserted'
            WHEN (n.s_title, n.s_artist_id, n.s_year, n.s_duration) <> (o.s_title, o.s_artist_id, o.s_year, o.s_duration)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM best n LEFT JOIN best o ON o.s_id = n.s_id AND NOT o.is_delivered
QUALIFY row_number() OVER (PARTITION BY n.s_id ORDER BY n.is_delivered DESC) = 1
