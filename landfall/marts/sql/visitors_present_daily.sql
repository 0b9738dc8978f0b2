SELECT addr_id, day AS night_date,
       count(*) FILTER (arr_date <= day AND (dep_date IS NULL OR day < dep_date)) AS present_count,
       count(*) FILTER (arr_date <= day AND dep_date IS NULL) AS open_count
FROM current_keyed, days_of_2016
WHERE arrdate BETWEEN 0 AND 21000
GROUP BY ALL
