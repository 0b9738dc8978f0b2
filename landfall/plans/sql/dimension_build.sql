-- CSV files don't tell empty text from null.
WITH listed AS (SELECT * FROM listed_ports WHERE port_id <> '' AND label <> ''),
web AS (
    SELECT iata_code AS port_id,
           max(concat_ws(', ', nullif(name, ''), nullif(municipality, ''), nullif(iso_region, '')))
               AS web_label
    FROM airport_codes
    WHERE contains(type, 'airport') AND iata_code NOT IN ('-', '0', '')
    GROUP BY ALL)
SELECT DISTINCT dimension, member_id, nullif(label, '') AS label, nullif(detail, '') AS detail
FROM (
    SELECT 'addr', addr_id, state_name, NULL FROM states
    UNION ALL SELECT 'resid', * FROM countries
    UNION ALL SELECT 'arrival_modes', *, NULL FROM arrival_modes
    UNION ALL SELECT 'visa_categories', *, NULL FROM visa_categories
    UNION ALL SELECT 'visa_types', * FROM visa_types
) AS t (dimension, member_id, label, detail)
WHERE member_id <> ''
UNION
SELECT 'ports', port_id, if(NOT placeholder OR web_label IS NULL, label, web_label), NULL
FROM listed FULL JOIN web USING (port_id)
