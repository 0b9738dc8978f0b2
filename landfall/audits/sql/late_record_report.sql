WITH entries AS (
    SELECT date_trunc('month', arr_date)::DATE AS arrival_month, source_file
    FROM keyed
    WHERE arrdate BETWEEN 0 AND 21000
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY source_file, arrdate) = 1)
SELECT *, sum(new_entries) OVER (one_month ORDER BY source_file)::BIGINT AS entries_so_far,
       entries_so_far / sum(new_entries) OVER one_month AS completeness
FROM (SELECT arrival_month, source_file, count(*) AS new_entries FROM entries GROUP BY ALL)
WINDOW one_month AS (PARTITION BY arrival_month)
