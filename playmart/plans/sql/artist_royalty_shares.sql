WITH credited AS (
    SELECT DISTINCT user_id, session_id, ts, artist, song, length, artist_id
    FROM listen_events JOIN song_records ON artist = artist_name AND song = title AND round(length) = round(duration)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL AND session_id IS NOT NULL
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
), weighed AS (
    SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month_start, user_id, artist_id,
           1 / count(*) OVER (PARTITION BY user_id, session_id, ts, artist, song, length) AS weight
    FROM credited
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY month_start) AS of_month,
           weight / sum(weight) OVER (PARTITION BY month_start, user_id)
                  / count(DISTINCT user_id) OVER (PARTITION BY month_start) AS of_listeners
    FROM weighed
)
SELECT month_start, artist_id, sum(weight) AS listens, count(DISTINCT user_id) AS listeners,
       sum(of_month) AS pooled_share, sum(of_listeners) AS listener_share
FROM shares GROUP BY month_start, artist_id
