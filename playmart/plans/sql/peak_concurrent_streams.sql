-- uses: plays
-- A date's peak is first reached at its midnight or at the start of a play.
WITH running AS (
    SELECT start_time, start_time + to_seconds(seconds) AS end_time FROM plays WHERE seconds > 0
), moments AS (
    SELECT start_time AS moment FROM running UNION SELECT start_time::DATE::TIMESTAMP FROM running
)
SELECT moment::DATE AS play_date, count(start_time) AS peak_streams, moment AS peak_time
FROM moments LEFT JOIN running ON start_time <= moment AND moment < end_time
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(start_time) DESC, moment) = 1
