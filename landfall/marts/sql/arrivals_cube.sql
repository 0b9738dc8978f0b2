SELECT port_id, arr_mode_id, addr_id, visatype_id, age_band,
       grouping(port_id, arr_mode_id, addr_id, visatype_id, age_band)::INT AS rolled_up,
       count(*) AS arrival_count
FROM (SELECT *, if(i94bir BETWEEN 0 AND 120, i94bir // 10 * 10, -1) AS age_band FROM fact)
GROUP BY CUBE (port_id, arr_mode_id, addr_id, visatype_id, age_band)
HAVING count(*) > 0
