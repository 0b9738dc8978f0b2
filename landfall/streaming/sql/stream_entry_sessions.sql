WITH days AS (
    SELECT admnum, arr_date,
           arr_date - lag(arr_date) OVER (PARTITION BY admnum ORDER BY arr_date) > 30 AS after_gap
    FROM keyed WHERE admnum > 0 AND arrdate BETWEEN 0 AND 21000 GROUP BY admnum, arr_date)
SELECT admnum, min(arr_date) AS first_date, max(arr_date) AS last_date, count(*)::INT AS entry_days
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY admnum ORDER BY arr_date) AS spell
      FROM days)
GROUP BY admnum, spell
