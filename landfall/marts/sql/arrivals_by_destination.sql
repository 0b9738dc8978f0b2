SELECT addr_id, coalesce(min(label), 'unknown') AS state_name, count(cicid) AS arrival_count,
       count(DISTINCT admnum) FILTER (admnum > 0) AS admissions,
       rank() OVER (ORDER BY count(cicid) DESC)::INT AS state_rank
FROM fact
FULL JOIN (SELECT addr_id, min(state_name) AS label FROM states WHERE addr_id IS NOT NULL
           GROUP BY ALL) USING (addr_id)
GROUP BY addr_id
