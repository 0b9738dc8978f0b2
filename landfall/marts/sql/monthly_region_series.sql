WITH counted AS (
    SELECT region_name, i94yr, i94mon, count(*) AS n
    FROM (SELECT *, coalesce((SELECT min(region_name) FROM countries d
                              WHERE d.country_id = f.country_id), 'unknown') AS region_name
          FROM fact f)
    WHERE i94yr IS NOT NULL AND i94mon BETWEEN 1 AND 12
    GROUP BY ALL),
months AS (SELECT DISTINCT region_name, i94yr, unnest(range(1, 13))::INT AS i94mon FROM counted)
SELECT m.*, coalesce(c.n, 0) AS arrival_count,
       sum(arrival_count) OVER (PARTITION BY m.region_name, m.i94yr ORDER BY m.i94mon)::BIGINT
           AS year_to_date,
       (arrival_count - p.n) / p.n AS month_change
FROM months m
LEFT JOIN counted c USING (region_name, i94yr, i94mon)
LEFT JOIN counted p ON p.region_name = m.region_name
    AND p.i94yr::BIGINT * 12 + p.i94mon + 1 = m.i94yr::BIGINT * 12 + m.i94mon
