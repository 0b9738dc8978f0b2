WITH differing AS (
    (SELECT * FROM ports EXCEPT SELECT port_id, label FROM listed_ports)
    UNION
    (SELECT port_id, label FROM listed_ports EXCEPT SELECT * FROM ports))
SELECT DISTINCT 'ports' AS dimension, port_id AS member_id,
       if(port_id IN (SELECT port_id FROM listed_ports), 'relabelled', 'added') AS change,
       (SELECT count(*) FROM records r
        WHERE r.i94port = d.port_id
           OR d.port_id = '888' AND '888' IN (SELECT port_id FROM listed_ports)
              AND NOT EXISTS (SELECT 1 FROM listed_ports l WHERE l.port_id = r.i94port)) AS records
FROM differing d
