SELECT *, avg(arrival_count) OVER (series ROWS 6 PRECEDING) AS mean_7d,
       sum(arrival_count) OVER series::BIGINT AS year_to_date,
       lag(arrival_count, 7) OVER series AS week_before
FROM port_days
WINDOW series AS (PARTITION BY port_id ORDER BY arr_date)
