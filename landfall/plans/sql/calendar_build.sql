SELECT DISTINCT arr_date, year(arr_date)::INT AS year, month(arr_date)::INT AS month,
       day(arr_date)::INT AS day
FROM fact
WHERE arr_date IS NOT NULL
