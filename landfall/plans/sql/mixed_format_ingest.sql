SELECT *, 'typed' AS source_format FROM typed_rows WHERE NOT starts_with(source_file, '.')
UNION ALL
SELECT *, 'csv' FROM csv_rows
