-- uses: log_objects, stage_events, stage_songs
SELECT *, records - loaded AS rejected
FROM (SELECT 'staging_events' AS table_name, count(DISTINCT file_path) AS files,
             (SELECT count(*) FROM log_objects) AS records, (SELECT count(*) FROM stage_events) AS loaded
      FROM log_lines
      UNION ALL
      SELECT 'staging_songs', count(DISTINCT file_path), count(*), (SELECT count(*) FROM stage_songs) FROM song_files)
