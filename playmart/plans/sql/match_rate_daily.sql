-- uses: song_events
SELECT log_date, count(*) AS song_events, count(*) FILTER (matches = 0) AS unmatched,
       count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many,
       sum(matches)::BIGINT AS pairs, count(*) FILTER (matches > 0) / count(*) AS match_rate
FROM song_events GROUP BY log_date
