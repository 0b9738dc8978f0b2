SELECT i94yr, i94mon, arr_mode_id,
       coalesce((SELECT min(mode_name) FROM arrival_modes d WHERE d.arr_mode_id = c.arr_mode_id),
                'unknown') AS mode_name,
       arrival_count, arrival_count / sum(arrival_count) OVER (PARTITION BY i94yr, i94mon) AS share
FROM (SELECT i94yr, i94mon, arr_mode_id, count(*) AS arrival_count FROM fact GROUP BY ALL) c
