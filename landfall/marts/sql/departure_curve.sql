WITH stays AS (
    SELECT visacategory_id, depdate BETWEEN arrdate AND 21000 AS finished,
           if(finished, depdate, 21000) - arrdate AS nights
    FROM current_keyed
    WHERE arrdate BETWEEN 0 AND 21000),
steps AS (
    SELECT visacategory_id, nights,
           (SELECT count(*) FROM stays o
            WHERE o.visacategory_id = s.visacategory_id AND o.nights >= s.nights) AS at_risk,
           count(*) AS departed
    FROM stays s WHERE finished GROUP BY visacategory_id, nights)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY visacategory_id ORDER BY nights)
              AS still_present
FROM steps
