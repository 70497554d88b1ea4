-- uses: plays, artist_names
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id))::INTEGER AS position,
       artist_id, artist_name, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM plays JOIN artist_names USING (artist_id)
WHERE location IS NOT NULL
GROUP BY location, artist_id, artist_name
QUALIFY position <= 5
