WITH RECURSIVE links AS (
    SELECT port_id, min(nullif(regexp_extract(label, '^[^(]*\(([^)]*)\)', 1), ''))
                        FILTER (contains(label, 'Collapsed')) AS successor
    FROM listed_ports GROUP BY port_id),
walks AS (
    SELECT port_id, port_id AS reached, [port_id] AS visited FROM links
    UNION ALL
    SELECT w.port_id, successor, list_append(visited, successor)
    FROM walks w JOIN links l ON l.port_id = reached
    WHERE NOT list_contains(visited, successor)),
ends AS (
    SELECT port_id, reached AS final_port_id, (len(visited) - 1)::INT AS hops FROM walks
    WHERE reached NOT IN (SELECT port_id FROM links WHERE successor IS NOT NULL))
SELECT port_id, final_port_id, hops, coalesce(n, 0) AS own_arrivals,
       if(hops IS NULL, NULL, sum(own_arrivals) OVER (PARTITION BY final_port_id))::BIGINT
           AS pooled_arrivals
FROM links
LEFT JOIN ends USING (port_id)
LEFT JOIN (SELECT i94port AS port_id, count(*) AS n FROM records GROUP BY ALL) USING (port_id)
