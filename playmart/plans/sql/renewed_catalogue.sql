-- uses: stage_songs
SELECT * EXCLUDE (file_path) FROM stage_songs
UNION ALL BY NAME SELECT * FROM main.song_records ANTI JOIN stage_songs USING (song_id)
