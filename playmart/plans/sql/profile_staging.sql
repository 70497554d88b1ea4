-- Whole and decimal numbers are compared as decimals, so that large ids stay apart.
WITH cells AS (
    SELECT 'listen_events' AS table_name, *
    FROM (SELECT COLUMNS('^(log_date|artist|auth|.*_name|gender|level|location|method|page|song|user_agent)$')::VARCHAR
          FROM listen_events) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME SELECT 'listen_events' AS table_name, *
    FROM (SELECT COLUMNS('^(item_in_session|length|registration|.*_id|status|ts)$')::DECIMAL(24, 5)
          FROM listen_events) UNPIVOT INCLUDE NULLS (exact FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME SELECT 'song_records' AS table_name, *
    FROM (SELECT artist_id, artist_location, artist_name, song_id, title
          FROM song_records) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME SELECT 'song_records' AS table_name, *
    FROM (SELECT COLUMNS('^(num_songs|duration|year)$')::DECIMAL(24, 5)
          FROM song_records) UNPIVOT INCLUDE NULLS (exact FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME SELECT 'song_records' AS table_name, *
    FROM (SELECT artist_latitude, artist_longitude
          FROM song_records) UNPIVOT INCLUDE NULLS (inexact FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, text, exact, coalesce(exact::VARCHAR::DOUBLE, inexact) AS number, count(*) AS copies,
           text IS NOT NULL OR exact IS NOT NULL OR inexact IS NOT NULL AS known
    FROM cells GROUP BY table_name, column_name, text, exact, inexact
), declared AS (
    SELECT 'listen_events' AS table_name, column_name FROM (DESCRIBE listen_events)
    UNION ALL SELECT 'song_records', column_name FROM (DESCRIBE song_records)
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT known), 0)::BIGINT AS null_rows, count(*) FILTER (known) AS distinct_values,
       coalesce(max(copies) FILTER (known), 0) AS top_rows, min(number) AS min_number, max(number) AS max_number,
       first(number ORDER BY copies DESC, exact, number) FILTER (known) AS top_number,
       min(text) AS min_text, max(text) AS max_text, first(text ORDER BY copies DESC, text) FILTER (known) AS top_text,
       sum((text = '')::INTEGER * copies)::BIGINT AS empty_rows
FROM declared LEFT JOIN counts USING (table_name, column_name) GROUP BY table_name, column_name
