-- uses: plays
WITH favourites AS (
    SELECT user_id, artist_id AS top_artist_id FROM plays GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists, count(DISTINCT session_id) AS sessions,
       count(DISTINCT start_time::DATE) AS active_days, sum(seconds)::BIGINT AS song_seconds,
       min(start_time) AS first_play, max(start_time) AS last_play, top_artist_id
FROM plays JOIN favourites USING (user_id)
GROUP BY user_id, top_artist_id
