-- uses: ranked_sightings
SELECT u_id, u_first_name, u_last_name, u_gender, u_level, last_ts FROM ranked_sightings WHERE recency = 1
