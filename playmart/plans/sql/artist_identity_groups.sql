WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name FROM song_records WHERE artist_id IS NOT NULL
), reach(artist_id, other_id) AS (
    SELECT DISTINCT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id FROM reach r JOIN named a ON a.artist_id = r.other_id JOIN named b USING (name)
)
SELECT r.artist_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size, count(DISTINCT name) AS group_names
FROM reach r JOIN named n ON n.artist_id = r.other_id
GROUP BY r.artist_id
