-- apart: old_star_rows, new_star_rows
WITH old AS (SELECT *, row_number() OVER (PARTITION BY content) AS copy_no, 1 AS in_old FROM old_star_rows),
new AS (SELECT *, row_number() OVER (PARTITION BY content) AS copy_no, 1 AS in_new FROM new_star_rows),
paired AS (
    SELECT old.*, in_new FROM old LEFT JOIN new USING (content, copy_no)
    UNION ALL BY NAME SELECT * FROM new ANTI JOIN old USING (content, copy_no)
)
SELECT table_name, start_time, user_id, session_id, catalogue_id,
       CASE 0 WHEN count(in_old) THEN 'added' WHEN count(in_new) THEN 'removed' ELSE 'changed' END AS change,
       count(in_old) AS old_rows, count(in_new) AS new_rows, count(in_old + in_new) AS common_rows
FROM paired GROUP BY table_name, start_time, user_id, session_id, catalogue_id HAVING common_rows < count(*)
