WITH listed (dimension, id, labels) AS (
    SELECT 'addr', addr_id, [state_name] FROM states
    UNION ALL SELECT 'resid', country_id, [country_name, region_name] FROM countries
    UNION ALL SELECT 'arrival_modes', arr_mode_id, [mode_name] FROM arrival_modes
    UNION ALL SELECT 'visa_categories', visacategory_id, [category_name] FROM visa_categories
    UNION ALL SELECT 'visa_types', visatype_id, [visa_name, law_section] FROM visa_types
    UNION ALL SELECT 'ports', port_id, [location] FROM ports)
SELECT dimension, count(labels) AS rows_read, count(labels) - count(id) AS null_keys,
       count(DISTINCT (id, labels)) FILTER (id IS NOT NULL) AS total, count(DISTINCT id) AS uniq,
       total > uniq AS has_duplicates, total = 0 AS is_empty
FROM defaults
LEFT JOIN listed USING (dimension)
GROUP BY dimension
