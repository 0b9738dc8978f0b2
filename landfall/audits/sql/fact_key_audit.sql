WITH ids AS (
    SELECT source_file, count(*) AS n,
           source_file > min(source_file) OVER (PARTITION BY cicid) AS resent
    FROM records GROUP BY cicid, source_file)
SELECT source_file, rows_read, null_keys, coalesce(sum(n), 0)::BIGINT AS total, count(n) AS uniq,
       count(*) FILTER (n > 1) AS conflicting_keys, count(*) FILTER (resent) AS resent_keys,
       null_keys = 0 AND conflicting_keys = 0 AND resent_keys = 0 AS key_ok
FROM (SELECT source_file, count(*) AS rows_read, count(*) - count(cicid) AS null_keys
      FROM typed_rows GROUP BY ALL)
LEFT JOIN ids USING (source_file)
GROUP BY source_file, rows_read, null_keys
