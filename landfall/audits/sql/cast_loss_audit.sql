WITH classified AS (
    SELECT source_file, column_name,
           regexp_extract(value, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS whole,
           CASE WHEN coalesce(trim(value, ' '), '') = '' THEN 'missing'
                WHEN whole = '' THEN 'junk'
                WHEN if(column_name IN ('cicid', 'admnum'),
                        try_cast(whole AS BIGINT), try_cast(whole AS INT)) IS NULL THEN 'overflow'
                WHEN regexp_matches(value, '\.[0-9]*[1-9]') THEN 'truncated'
                ELSE 'clean' END AS outcome
    FROM arrivals_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        cicid, i94yr, i94mon, arrdate, depdate, i94res, i94mode, i94visa, i94bir, biryear, insnum,
        admnum)))
SELECT source_file, column_name,
       count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'junk') AS n_junk,
       count(*) FILTER (outcome = 'overflow') AS n_overflow,
       count(*) FILTER (outcome = 'truncated') AS n_truncated,
       count(*) FILTER (outcome = 'clean') AS n_clean
FROM classified
GROUP BY ALL
