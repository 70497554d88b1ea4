-- uses: matched_pairs
SELECT *
FROM matched_pairs
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL AND session_id IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL
