SELECT visatype_id, arr_mode_id, count(*) AS stay_count, sum(nights)::BIGINT AS total_nights,
       avg(nights) AS mean_nights,
       list(nights ORDER BY nights)[(count(*) + 1) // 2] AS median_nights,
       list(nights ORDER BY nights)[(count(*) * 9 + 9) // 10] AS p90_nights
FROM (SELECT *, depdate - arrdate AS nights FROM keyed
      WHERE arrdate BETWEEN 0 AND 21000 AND depdate BETWEEN arrdate AND 36525)
GROUP BY visatype_id, arr_mode_id
