WITH first_files AS (
    SELECT min(source_file) AS source_file FROM fact WHERE arr_date IS NOT NULL GROUP BY arr_date)
SELECT source_file, if(source_file < 'arrivals_2016_07', 1, 2) AS run_no, count(*) AS rec_read,
       (SELECT count(*) FROM records r WHERE r.source_file = t.source_file) AS rec_saved,
       (SELECT count(*) FROM first_files f WHERE f.source_file = t.source_file) AS new_dates
FROM typed_rows t
GROUP BY source_file
