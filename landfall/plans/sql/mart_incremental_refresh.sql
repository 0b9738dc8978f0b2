SELECT i94yr, i94mon, port_id, count(*) AS arrival_count, count(dep_date) AS departure_count,
       count(DISTINCT source_file) AS file_count, max(source_file) AS last_file
FROM fact
GROUP BY ALL
