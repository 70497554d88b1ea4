-- uses: plays
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM plays)
)
SELECT a.artist_id,
       (row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) DESC, b.artist_id))::INTEGER AS position,
       b.artist_id AS similar_artist_id, count(*) AS shared_sessions,
       count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.artist_id <> b.artist_id
GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
HAVING count(*) >= 2
QUALIFY position <= 5
