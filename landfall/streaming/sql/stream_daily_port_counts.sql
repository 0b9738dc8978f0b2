SELECT arr_date, port_id, count(DISTINCT cicid) AS entry_count
FROM keyed
WHERE arrdate BETWEEN 0 AND 21000
GROUP BY ALL
