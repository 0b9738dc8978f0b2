SELECT window_start, addr_id, window_start + 7 AS window_end, count(*) AS arrival_count,
       count(*) FILTER (i94visa = 2) AS leisure_count
FROM (SELECT addr_id, i94visa, arr_date - unnest(range(7))::INT AS window_start
      FROM keyed WHERE arrdate BETWEEN 0 AND 21000)
GROUP BY window_start, addr_id
