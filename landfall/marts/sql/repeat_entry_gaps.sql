SELECT admnum, row_number() OVER visitor::INT AS entry_no, DATE '1960-01-01' + arrdate AS arr_date,
       arrdate - lag(arrdate) OVER visitor AS days_since_entry,
       arrdate - lag(departure) OVER visitor AS days_abroad
FROM (SELECT admnum, arrdate, max(depdate) FILTER (depdate BETWEEN arrdate AND 36525) AS departure
      FROM records WHERE admnum > 0 AND arrdate BETWEEN 0 AND 21000 GROUP BY ALL)
WINDOW visitor AS (PARTITION BY admnum ORDER BY arrdate)
QUALIFY entry_no > 1
