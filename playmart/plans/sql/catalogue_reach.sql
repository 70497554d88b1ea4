-- uses: plays
WITH songs AS (
    SELECT song_id, CASE WHEN max(year) > 0 THEN max(year) // 10 * 10 ELSE 0 END::INTEGER AS decade
    FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
)
SELECT decade, count(DISTINCT s.song_id) AS songs, count(DISTINCT p.song_id) AS played_songs,
       count(*) FILTER (p.song_id IS NULL) AS unplayed_songs, count(p.song_id) AS plays
FROM songs s LEFT JOIN plays p ON p.song_id = s.song_id
GROUP BY decade
