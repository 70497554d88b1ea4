-- uses: plays
SELECT count(*) AS plays FROM plays
