SELECT 'fact' AS table_name, 'cicid' AS key_column, count(DISTINCT cicid) AS distinct_keys,
       0::BIGINT AS null_keys
FROM fact
UNION ALL
SELECT 'dates', 'arr_date', count(DISTINCT arr_date), 0 FROM fact
UNION ALL
SELECT dimension, key_column, (SELECT count(*) FROM members m WHERE m.dimension = d.dimension), 0
FROM defaults d
