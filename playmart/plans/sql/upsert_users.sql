-- uses: ranked_sightings, current_users
WITH earlier AS (
    SELECT * FROM ranked_sightings
    WHERE log_date < DATE '2025-03-01'
    QUALIFY recency = min(recency) OVER (PARTITION BY u_id)
)
SELECT u.*,
       CASE WHEN e.u_id IS NULL THEN 'inserted'
            WHEN (u.u_first_name, u.u_last_name, u.u_gender, u.u_level)
              <> (e.u_first_name, e.u_last_name, e.u_gender, e.u_level) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM current_users u LEFT JOIN earlier e USING (u_id)
