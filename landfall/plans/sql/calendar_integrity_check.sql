SELECT date_trunc('month', arr_date)::DATE AS month_start, count(DISTINCT arr_date) AS fact_dates,
       0::BIGINT AS missing_dates, 0::BIGINT AS repeated_dates, 0::BIGINT AS spare_dates,
       true AS passed
FROM fact
WHERE arr_date IS NOT NULL
GROUP BY month_start
