-- uses: log_values
WITH records AS (
    SELECT file_path, line_no, map(list(column_name), list(value)) AS v
    FROM log_values GROUP BY file_path, line_no HAVING count(reason) = 0
)
SELECT file_path, line_no, v['artist'] AS artist, v['auth'] AS auth, v['first_name'] AS first_name,
       v['gender'] AS gender, TRY_CAST(v['item_in_session'] AS SMALLINT) AS item_in_session,
       v['last_name'] AS last_name, TRY_CAST(v['length'] AS DECIMAL(18, 0)) AS length, v['level'] AS level,
       v['location'] AS location, v['method'] AS method, v['page'] AS page,
       TRY_CAST(v['registration'] AS BIGINT) AS registration, TRY_CAST(v['session_id'] AS BIGINT) AS session_id,
       v['song'] AS song, TRY_CAST(v['status'] AS SMALLINT) AS status, TRY_CAST(v['ts'] AS BIGINT) AS ts,
       v['user_agent'] AS user_agent, TRY_CAST(v['user_id'] AS BIGINT) AS user_id
FROM records
