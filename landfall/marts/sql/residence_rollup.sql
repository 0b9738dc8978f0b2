SELECT i94yr,
       CASE grouping(region_name, country_id) WHEN 0 THEN 'country' WHEN 1 THEN 'region'
            ELSE 'total' END AS grain,
       region_name, country_id, count(*) AS arrival_count,
       count(DISTINCT admnum) FILTER (admnum > 0) AS admissions
FROM (SELECT *, coalesce((SELECT min(region_name) FROM countries d
                          WHERE d.country_id = f.country_id), 'unknown') AS region_name FROM fact f)
GROUP BY i94yr, ROLLUP (region_name, country_id)
