-- uses: plays
SELECT day(start_time)::SMALLINT AS day, count(*) AS plays FROM plays GROUP BY ALL ORDER BY count(*) DESC, day LIMIT 5
