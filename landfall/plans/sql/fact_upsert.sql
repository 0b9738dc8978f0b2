SELECT *, min(source_file) OVER entry AS first_file, count(*) OVER entry AS versions
FROM records
WINDOW entry AS (PARTITION BY cicid)
QUALIFY 1 = row_number() OVER (
    PARTITION BY cicid
    ORDER BY source_file DESC, i94yr DESC, i94mon DESC, arrdate DESC, depdate DESC, i94res DESC,
             i94port DESC, i94mode DESC, i94addr DESC, i94visa DESC, visatype DESC, i94bir DESC,
             biryear DESC, gender DESC, matflag DESC, dtaddto DESC, insnum DESC, admnum DESC)
