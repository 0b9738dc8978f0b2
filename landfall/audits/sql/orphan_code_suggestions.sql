WITH usage AS (
    SELECT column_name, raw_value, count(*) AS records
    FROM (UNPIVOT records ON i94addr, visatype, i94port INTO NAME column_name VALUE raw_value)
    GROUP BY ALL),
orphans AS (
    SELECT *, translate(trim(raw_value, ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM usage u
    ANTI JOIN members m ON m.column_name = u.column_name AND member_id = raw_value),
-- levenshtein() counts bytes, so one edit at position i is spelt out in characters.
near AS (
    SELECT o.column_name, o.raw_value, member_id, (member_id <> tidied)::INT AS distance
    FROM orphans o
    JOIN members m USING (column_name)
    LEFT JOIN usage u ON u.column_name = o.column_name AND u.raw_value = member_id
    WHERE list_bool_or(list_transform(range(length(member_id) + 1), lambda i:
        left(tidied, i) = left(member_id, i) AND (
            substr(tidied, i + 2) IN (substr(member_id, i + 1), substr(member_id, i + 2))
            OR substr(tidied, i + 1) = substr(member_id, i + 2))))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o.column_name, o.raw_value ORDER BY distance, u.records DESC, member_id))
SELECT column_name, raw_value, records, member_id AS suggestion, distance
FROM orphans
LEFT JOIN near USING (column_name, raw_value)
