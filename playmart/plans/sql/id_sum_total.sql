-- uses: number_songplays
SELECT sum(sp_id)::DECIMAL(38, 0) AS id_sum FROM number_songplays
