SELECT i94yr, country_id,
       coalesce((SELECT min(country_name) FROM countries d WHERE d.country_id = f.country_id),
                'unknown') AS country_name,
       count(*) FILTER (i94mon = 1) AS m01, count(*) FILTER (i94mon = 2) AS m02,
       count(*) FILTER (i94mon = 3) AS m03, count(*) FILTER (i94mon = 4) AS m04,
       count(*) FILTER (i94mon = 5) AS m05, count(*) FILTER (i94mon = 6) AS m06,
       count(*) FILTER (i94mon = 7) AS m07, count(*) FILTER (i94mon = 8) AS m08,
       count(*) FILTER (i94mon = 9) AS m09, count(*) FILTER (i94mon = 10) AS m10,
       count(*) FILTER (i94mon = 11) AS m11, count(*) FILTER (i94mon = 12) AS m12,
       count(*) - count(*) FILTER (i94mon BETWEEN 1 AND 12) AS month_unknown, count(*) AS total
FROM fact f
GROUP BY i94yr, country_id
