-- uses: stage_events
SELECT NULL::DATE AS log_date, * FROM stage_events
