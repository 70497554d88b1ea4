-- uses: plays
SELECT (cell // 24)::SMALLINT AS weekday, (cell % 24)::SMALLINT AS hour, count(level) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(*) FILTER (level = 'free') AS free_plays,
       count(level) / nullif((SELECT count(*) FROM plays), 0) AS share
FROM range(168) cells(cell) LEFT JOIN plays ON cell = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY cell
