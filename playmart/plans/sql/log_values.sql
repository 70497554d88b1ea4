-- uses: log_objects
-- One row per line and mapped column, with the value as text and what is wrong with it.
WITH texts AS (
    SELECT file_path, line_no, ordinal, column_name,
           json_extract_string(object, '$."' || json_path[4:-3] || '"') AS value
    FROM log_objects, log_paths
    WHERE object IS NOT NULL
)
SELECT *,
       CASE WHEN column_name = 'length' THEN
                CASE WHEN value <> '' AND TRY_CAST(value AS DECIMAL(18, 0)) IS NULL THEN 'bad_number' END
            WHEN column_name IN ('item_in_session', 'status') THEN
                CASE WHEN value <> '' AND NOT coalesce(TRY_CAST(value AS SMALLINT) = TRY_CAST(value AS DECIMAL(38, 19)), false)
                     THEN 'bad_number' END
            WHEN column_name IN ('registration', 'session_id', 'ts', 'user_id') THEN
                CASE WHEN value <> '' AND NOT coalesce(TRY_CAST(value AS BIGINT) = TRY_CAST(value AS DECIMAL(38, 19)), false)
                     THEN 'bad_number' END
            WHEN strlen(value) > CASE column_name WHEN 'auth' THEN 10 WHEN 'gender' THEN 10 WHEN 'level' THEN 6
                                                  WHEN 'method' THEN 6 WHEN 'page' THEN 20 ELSE 256 END
            THEN 'too_long' END AS reason
FROM texts
