SELECT cicid, source_file, arrdate, depdate,
       CASE WHEN arrdate IS NULL THEN -1 WHEN bad_arrdate IS NULL THEN 1 END AS check_arr_date,
       CASE WHEN depdate IS NULL THEN -1 WHEN bad_depdate IS NULL THEN 1 END AS check_dep_date,
       arr_date, dep_date
FROM keyed
