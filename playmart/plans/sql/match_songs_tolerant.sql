WITH logged AS (
    SELECT artist, song, length, count(*) AS events,
           regexp_replace(trim(lower(nfc_normalize(artist)), ' '), ' +', ' ', 'g') AS name_key,
           regexp_replace(trim(lower(nfc_normalize(song)), ' '), ' +', ' ', 'g') AS title_key
    FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
    GROUP BY artist, song, length
), catalogued AS (
    SELECT song_id, duration,
           regexp_replace(trim(lower(nfc_normalize(artist_name)), ' '), ' +', ' ', 'g') AS name_key,
           regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g') AS title_key
    FROM song_records WHERE song_id IS NOT NULL
)
SELECT artist, song, length, events, song_id, abs(duration - length)::DECIMAL(18, 5) AS gap_seconds
FROM logged l
LEFT JOIN catalogued c ON l.name_key = c.name_key AND l.title_key = c.title_key AND abs(duration - length) <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY abs(duration - length), song_id) = 1
