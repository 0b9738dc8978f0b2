WITH used AS (UNPIVOT (SELECT COLUMNS('_id$') FROM fact) ON * INTO NAME key_column VALUE held)
SELECT d.key_column, count(held) AS fact_rows, 0::BIGINT AS null_rows,
       count(*) FILTER (held = d.member_id) AS default_rows,
       count(held) - count(m.member_id) AS dangling_rows, dangling_rows = 0 AS passed
FROM defaults d
LEFT JOIN used u ON u.key_column = d.key_column
LEFT JOIN members m ON m.key_column = d.key_column AND m.member_id = held
GROUP BY d.key_column
