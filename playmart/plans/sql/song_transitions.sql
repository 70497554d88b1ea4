WITH steps AS (
    SELECT artist, song, lead(artist) OVER w AS next_artist, lead(song) OVER w AS next_song
    FROM (SELECT DISTINCT user_id, session_id, ts, item_in_session, artist, song FROM listen_events
          WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
            AND artist IS NOT NULL AND song IS NOT NULL)
    WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session NULLS LAST, artist, song)
)
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song))::INTEGER AS position,
       next_artist, next_song, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM steps WHERE next_artist IS NOT NULL
GROUP BY artist, song, next_artist, next_song
QUALIFY position <= 3
