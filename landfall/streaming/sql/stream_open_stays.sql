SELECT cicid, source_file, min(arr_date) FILTER (arrdate BETWEEN 0 AND 21000) AS arr_date,
       21000 - min(arrdate) FILTER (arrdate BETWEEN 0 AND 21000) AS days_open
FROM current_keyed
GROUP BY cicid, source_file
HAVING count(dep_date) = 0 AND days_open IS NOT NULL
