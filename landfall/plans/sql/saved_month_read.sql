SELECT cicid, i94yr, i94mon, arr_date, dep_date, insnum, admnum, source_file
FROM fact
WHERE i94yr = 2016 AND i94mon BETWEEN 6 AND 8
