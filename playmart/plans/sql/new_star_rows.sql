-- uses: song_records = renewed_catalogue, star_rows
SELECT * FROM star_rows
