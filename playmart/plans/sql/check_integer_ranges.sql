WITH targets(column_name, target_type, low, high) AS (
    VALUES ('user_id', 'smallint', -32768, 32767), ('user_id', 'int', -2147483648, 2147483647),
           ('session_id', 'smallint', -32768, 32767), ('session_id', 'int', -2147483648, 2147483647)
), ids AS (
    SELECT column_name, id FROM listen_events UNPIVOT (id FOR column_name IN (user_id, session_id))
)
SELECT column_name, target_type, count(*) FILTER (id NOT BETWEEN low AND high) AS bad_rows,
       count(DISTINCT id) FILTER (id NOT BETWEEN low AND high) AS bad_values, min(id) AS min_value, max(id) AS max_value
FROM targets LEFT JOIN ids USING (column_name)
GROUP BY ALL
