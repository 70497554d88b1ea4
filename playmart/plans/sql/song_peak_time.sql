-- uses: plays
WITH hours AS (
    SELECT title, hour(start_time)::SMALLINT AS peak_hour, count(*) AS peak_hour_plays
    FROM plays GROUP BY title, peak_hour
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, peak_hour) = 1
), weekdays AS (
    SELECT title, dayofweek(start_time)::SMALLINT AS peak_weekday, count(*) AS peak_weekday_plays
    FROM plays GROUP BY title, peak_weekday
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, peak_weekday) = 1
)
SELECT * FROM (SELECT title, count(*) AS plays FROM plays GROUP BY title) JOIN hours USING (title) JOIN weekdays USING (title)
