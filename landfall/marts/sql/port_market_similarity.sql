WITH profiles AS (
    SELECT port_id, country_id, n / sqrt(sum(n * n) OVER (PARTITION BY port_id)) AS weight
    FROM (SELECT port_id, country_id, count(*) AS n FROM fact
          WHERE port_id <> '888' AND country_id <> '999' GROUP BY ALL))
SELECT port_id,
       row_number() OVER (
           PARTITION BY port_id ORDER BY round(similarity, 9) DESC, peer_port_id)::INT AS peer_rank,
       peer_port_id, similarity
FROM (SELECT a.port_id, b.port_id AS peer_port_id, sum(a.weight * b.weight) AS similarity
      FROM profiles a JOIN profiles b ON a.country_id = b.country_id AND a.port_id <> b.port_id
      GROUP BY ALL)
QUALIFY peer_rank <= 5
