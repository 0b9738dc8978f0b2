SELECT addr_id,
       row_number() OVER (PARTITION BY addr_id ORDER BY arrival_count DESC, country_id)::INT
           AS market_rank,
       country_id, arrival_count, arrival_count / state_total AS share
FROM (SELECT addr_id, country_id, count(*) AS arrival_count FROM fact GROUP BY ALL)
JOIN (SELECT addr_id, count(*) AS state_total FROM fact GROUP BY ALL) USING (addr_id)
WHERE country_id <> '999'
QUALIFY market_rank <= 5
