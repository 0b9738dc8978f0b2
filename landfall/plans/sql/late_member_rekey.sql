SELECT cicid, source_file, i94yr, i94mon, '888' AS old_port_id, port_id
FROM fact
WHERE port_id <> '888' AND port_id NOT IN (SELECT port_id FROM listed_ports)
