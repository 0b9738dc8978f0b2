SELECT port_id, addr_id, n AS arrival_count, n / sum(n) OVER (PARTITION BY port_id) AS port_share,
       n / sum(n) OVER (PARTITION BY addr_id) AS state_share,
       port_share / (sum(n) OVER (PARTITION BY addr_id) / sum(n) OVER ()) AS lift
FROM (SELECT port_id, addr_id, count(*) AS n FROM fact GROUP BY ALL)
