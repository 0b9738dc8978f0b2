SELECT source_file, i94yr, i94mon, count(*) AS records, count(DISTINCT cicid) AS record_ids,
       min(arr_date) AS first_arrival, max(arr_date) AS last_arrival
FROM fact
GROUP BY ALL
