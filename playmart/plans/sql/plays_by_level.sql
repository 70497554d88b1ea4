-- uses: plays
SELECT level, count(*) AS plays FROM plays GROUP BY level
