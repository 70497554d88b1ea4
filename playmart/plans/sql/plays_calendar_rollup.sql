-- uses: plays
SELECT period, level, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM (SELECT *, unnest([strftime(start_time, '%Y-%m-%d'), strftime(start_time, '%Y-%m'), strftime(start_time, '%Y'), 'all'])
                AS period
      FROM plays)
GROUP BY GROUPING SETS ((period, level), (period))
