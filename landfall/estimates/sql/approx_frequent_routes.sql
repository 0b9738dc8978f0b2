SELECT i94res, i94port, i94addr, count(*) AS arrival_estimate
FROM records
WHERE i94res IS NOT NULL AND i94port IS NOT NULL AND i94addr IS NOT NULL
GROUP BY i94res, i94port, i94addr
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
