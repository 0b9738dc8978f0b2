WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (source_file))::TEXT FROM typed_rows)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_values,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE arrivals) WHERE column_name <> 'source_file')
LEFT JOIN counted USING (column_name)
GROUP BY column_name
