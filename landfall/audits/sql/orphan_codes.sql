SELECT column_name, raw_value, count(*) AS records, count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM invalid_values
WHERE column_name NOT IN ('arrdate', 'depdate')
GROUP BY ALL
