SELECT visatype_id, count(*) AS expected,
       count(*) FILTER (depdate BETWEEN 0 AND 21000 AND dep_date > due) AS left_late,
       count(*) - count(*) FILTER (depdate BETWEEN 0 AND 21000) AS no_departure,
       (left_late + no_departure) / expected AS overstay_rate
FROM (SELECT *, try_strptime(dtaddto[:2] || '/' || dtaddto[3:4] || '/' || dtaddto[5:],
                             '%m/%d/%Y')::DATE AS due
      FROM current_keyed WHERE regexp_full_match(dtaddto, '[0-9]{8}'))
WHERE due BETWEEN DATE '1960-01-01' AND DATE '2017-06-29'
GROUP BY visatype_id
