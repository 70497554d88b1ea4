-- uses: number_songplays
SELECT day(sp_start_time)::SMALLINT AS day, sum(sp_id)::DECIMAL(38, 0) AS id_sum
FROM number_songplays
GROUP BY ALL ORDER BY id_sum DESC, day LIMIT 5
