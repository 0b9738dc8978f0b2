SELECT i94yr, visacategory_id, visatype_id,
       coalesce((SELECT min(category_name) FROM visa_categories d
                 WHERE d.visacategory_id = c.visacategory_id), 'unknown') AS category_name,
       coalesce((SELECT min(visa_name) FROM visa_types d
                 WHERE d.visatype_id = c.visatype_id), 'unknown') AS visa_name,
       n AS arrival_count, n / sum(n) OVER (PARTITION BY i94yr, visacategory_id) AS category_share
FROM (SELECT i94yr, visacategory_id, visatype_id, count(*) AS n FROM fact GROUP BY ALL) c
