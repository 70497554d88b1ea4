-- uses: listen_events = staged_as_events, song_records = stage_songs
-- uses: id_sum_total, id_sum_by_level, id_sum_top_users, id_sum_top_days
-- uses: plays_total, plays_by_level, plays_top_users, plays_top_days
SELECT report, label, value::DECIMAL(38, 0) AS value
FROM (SELECT 'id_sum_total' AS report, 'all' AS label, id_sum AS value FROM id_sum_total
      UNION ALL SELECT 'id_sum_by_level', level, id_sum FROM id_sum_by_level
      UNION ALL SELECT 'id_sum_top_users', full_name, id_sum FROM id_sum_top_users
      UNION ALL SELECT 'id_sum_top_days', day::VARCHAR, id_sum FROM id_sum_top_days
      UNION ALL SELECT 'plays_total', 'all', plays FROM plays_total
      UNION ALL SELECT 'plays_by_level', level, plays FROM plays_by_level
      UNION ALL SELECT 'plays_top_users', user_id::VARCHAR, plays FROM plays_top_users
      UNION ALL SELECT 'plays_top_days', day::VARCHAR, plays FROM plays_top_days)
