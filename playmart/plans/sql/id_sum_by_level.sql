-- uses: number_songplays
SELECT sp_level AS level, sum(sp_id)::DECIMAL(38, 0) AS id_sum FROM number_songplays GROUP BY ALL
