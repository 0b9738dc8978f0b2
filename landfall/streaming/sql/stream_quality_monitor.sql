SELECT source_file, count(*) AS rows_seen, count(*) - count(cicid) AS null_key_rows,
       count(*) FILTER (invalid) AS invalid_rows,
       count(*) FILTER (invalid OR cicid IS NULL) AS bad_rows, bad_rows * 10 > rows_seen AS alert
FROM (SELECT source_file, cicid, coalesce(*COLUMNS('^bad_')) AS bad, bad IS NOT NULL AS invalid
      FROM keyed_rows)
GROUP BY source_file
