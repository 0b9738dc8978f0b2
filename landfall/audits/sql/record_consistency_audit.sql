WITH verdicts AS (
    SELECT source_file, unnest([
        {rule_name: 'departure_order', broken: depdate < arrdate,
         usable: arrdate BETWEEN 0 AND 21000 AND dep_date IS NOT NULL},
        {rule_name: 'reporting_month', broken: year(arr_date) <> i94yr OR month(arr_date) <> i94mon,
         usable: arrdate BETWEEN 0 AND 21000 AND i94yr IS NOT NULL AND i94mon IS NOT NULL},
        {rule_name: 'age', broken: abs(i94yr::BIGINT - biryear - i94bir) > 1,
         usable: i94yr IS NOT NULL AND biryear IS NOT NULL AND i94bir IS NOT NULL},
        {rule_name: 'match_flag', broken: (matflag IS DISTINCT FROM 'M') <> (dep_date IS NULL),
         usable: true}], recursive := true)
    FROM keyed)
SELECT source_file, rule_name, count(*) FILTER (usable) AS checked,
       count(*) FILTER (usable AND broken) AS failed
FROM verdicts
GROUP BY ALL
