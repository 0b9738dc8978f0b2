WITH baskets AS (
    SELECT list_filter(['i94addr=' || i94addr, 'i94mode=' || i94mode, 'i94port=' || i94port,
                        'i94res=' || i94res, 'visatype=' || visatype],
                       lambda item: item IS NOT NULL) AS basket, count(*) AS n
    FROM records GROUP BY ALL),
itemsets AS (
    SELECT list_filter(basket, lambda item, i: mask & (1 << (i - 1)) > 0) AS items,
           sum(n)::BIGINT AS n
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    GROUP BY items
    HAVING sum(n) * 200 >= (SELECT count(*) FROM records))
SELECT array_to_string(a.items, ' & ') AS antecedent, consequent, r.n AS support_count,
       r.n / a.n AS confidence, confidence / (c.n / (SELECT count(*) FROM records)) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM itemsets) r
JOIN itemsets a ON a.items = list_filter(r.items, lambda item: item <> consequent)
JOIN itemsets c ON c.items = [consequent]
WHERE r.n * 2 >= a.n
