WITH pairs AS (
    SELECT visatype_id, visacategory_id, count(*) AS records FROM fact
    WHERE visatype_id <> '888' AND visacategory_id <> '9'
    GROUP BY ALL)
SELECT pairs.*, records / total AS share, usual_category_id
FROM pairs
JOIN (SELECT visatype_id, sum(records) AS total,
             first(visacategory_id ORDER BY records DESC, visacategory_id) AS usual_category_id
      FROM pairs GROUP BY ALL) USING (visatype_id)
WHERE visacategory_id <> usual_category_id
