WITH versions AS (
    SELECT * FROM records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cicid, source_file
        ORDER BY i94yr DESC, i94mon DESC, arrdate DESC, depdate DESC, i94res DESC, i94port DESC,
                 i94mode DESC, i94addr DESC, i94visa DESC, visatype DESC, i94bir DESC, biryear DESC,
                 gender DESC, matflag DESC, dtaddto DESC, insnum DESC, admnum DESC))
SELECT cicid, source_file, column_name, lag(source_file) OVER history AS previous_file,
       lag(value) OVER history AS old_value, value AS new_value
FROM (SELECT cicid, COLUMNS(* EXCLUDE (cicid))::TEXT FROM versions)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (cicid, source_file))))
WINDOW history AS (PARTITION BY cicid, column_name ORDER BY source_file)
QUALIFY previous_file IS NOT NULL AND old_value IS DISTINCT FROM new_value
