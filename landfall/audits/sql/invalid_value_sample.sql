SELECT source_file, column_name,
       row_number() OVER (field ORDER BY cicid, raw_value)::INT AS sample_no,
       count(*) OVER field AS invalid_count, cicid, raw_value
FROM invalid_values
WINDOW field AS (PARTITION BY source_file, column_name)
QUALIFY sample_no <= 10
