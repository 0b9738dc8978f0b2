WITH shares AS (
    SELECT source_file, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY source_file, column_name) AS share
    FROM (SELECT source_file, i94addr, i94res::TEXT AS i94res, i94mode::TEXT AS i94mode,
                 i94visa::TEXT AS i94visa, visatype, i94port FROM records)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    GROUP BY source_file, column_name, value),
steps AS (
    SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file
    FROM records GROUP BY source_file QUALIFY previous_file IS NOT NULL),
paired AS (
    SELECT p.source_file, previous_file, column_name, value,
           max(share) FILTER (s.source_file = p.source_file) AS now,
           max(share) FILTER (s.source_file = previous_file) AS earlier
    FROM steps p JOIN shares s ON s.source_file IN (p.source_file, previous_file)
    GROUP BY ALL)
SELECT source_file, column_name, previous_file,
       sum(abs(coalesce(now, 0) - coalesce(earlier, 0))) / 2 AS distance,
       count(*) - count(earlier) AS new_values, count(*) - count(now) AS lost_values
FROM paired
GROUP BY ALL
