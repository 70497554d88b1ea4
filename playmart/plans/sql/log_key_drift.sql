-- uses: log_objects
WITH entries AS (
    SELECT file_path, json_key, json_type(object, '$."' || json_key || '"') AS type
    FROM (SELECT file_path, object, unnest(list_distinct(json_keys(object))) AS json_key FROM log_objects)
)
SELECT json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       json_key IN (SELECT json_path[4:-3] FROM log_paths) AS mapped,
       count(*) AS lines, count(DISTINCT file_path) AS files, min(file_path) AS first_file
FROM entries
GROUP BY json_key, kind
