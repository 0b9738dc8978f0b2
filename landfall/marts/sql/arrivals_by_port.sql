SELECT i94yr, i94mon, port_id,
       coalesce((SELECT min(location) FROM ports d WHERE d.port_id = c.port_id), 'unknown')
           AS location,
       arrival_count, arrival_count / sum(arrival_count) OVER (PARTITION BY i94yr, i94mon) AS share
FROM (SELECT i94yr, i94mon, port_id, count(*) AS arrival_count FROM fact GROUP BY ALL) c
