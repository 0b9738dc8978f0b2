WITH nights AS (
    SELECT country_id, stay, DATE '1960-01-01' + unnest(range(arrdate, depdate))::INT AS night
    FROM (SELECT *, row_number() OVER () AS stay FROM current_keyed
          WHERE arrdate BETWEEN 0 AND 21000 AND depdate BETWEEN arrdate AND 36525))
SELECT country_id, date_trunc('month', night)::DATE AS month_start, count(*) AS visitor_nights,
       count(DISTINCT stay) AS stay_count
FROM nights
GROUP BY ALL
