SELECT i94yr, age // 10 * 10 AS age_band, gender, count(*) AS arrival_count,
       count(*) / sum(count(*)) OVER (PARTITION BY i94yr) AS share, avg(age) AS mean_age
FROM (SELECT *, if(i94bir BETWEEN 0 AND 120, i94bir, NULL) AS age FROM records)
GROUP BY i94yr, age_band, gender
