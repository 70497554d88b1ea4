-- uses: merge_time_dimension
SELECT * EXCLUDE (load_no) FROM merge_time_dimension
