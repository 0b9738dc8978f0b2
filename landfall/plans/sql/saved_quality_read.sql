WITH loaded AS (
    SELECT *, if(source_file = 'arrivals_2016_08.sas7bdat', 21000, 20681) AS run_day FROM keyed),
values_by_column AS (
    SELECT source_file, run_day, unnest([
        {column_name: 'i94addr', missing: i94addr IS NULL, bad: bad_i94addr NOT NULL, filled: true},
        {column_name: 'i94res', missing: i94res IS NULL, bad: bad_i94res NOT NULL, filled: true},
        {column_name: 'i94mode', missing: i94mode IS NULL, bad: bad_i94mode NOT NULL, filled: true},
        {column_name: 'i94visa', missing: i94visa IS NULL, bad: bad_i94visa NOT NULL, filled: true},
        {column_name: 'visatype', missing: visatype IS NULL, bad: bad_visatype NOT NULL,
         filled: true},
        {column_name: 'i94port', missing: i94port IS NULL, bad: bad_i94port NOT NULL, filled: true},
        {column_name: 'arrdate', missing: arrdate IS NULL, bad: arrdate NOT BETWEEN 0 AND run_day,
         filled: arrdate BETWEEN 0 AND run_day
                 OR i94yr BETWEEN 1 AND 9999 AND i94mon BETWEEN 1 AND 12},
        {column_name: 'depdate', missing: depdate IS NULL, bad: bad_depdate NOT NULL,
         filled: dep_date NOT NULL}], recursive := true)
    FROM loaded),
listed AS (SELECT column_name FROM members SEMI JOIN defaults USING (dimension, member_id))
SELECT source_file, column_name, run_day, count(*) FILTER (missing) AS null_before,
       count(*) FILTER (bad OR missing AND column_name NOT IN ('arrdate', 'depdate')
                                       AND column_name NOT IN (FROM listed)) AS incorrect,
       count(*) FILTER (filled IS NOT TRUE) AS null_after
FROM values_by_column
GROUP BY source_file, column_name, run_day
