WITH described AS (
    SELECT artist_id AS a_id, artist_name AS a_name, artist_location AS a_location,
           artist_latitude AS a_latitude, artist_longitude AS a_longitude, count(*) AS n
    FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (n),
       count(*) OVER (PARTITION BY a_id) AS variants, (sum(n) OVER (PARTITION BY a_id))::BIGINT AS records
FROM described
QUALIFY row_number() OVER (PARTITION BY a_id ORDER BY n DESC, a_name, a_location NULLS LAST,
                                                      a_latitude NULLS LAST, a_longitude NULLS LAST) = 1
