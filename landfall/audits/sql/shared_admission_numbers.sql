SELECT admnum, count(DISTINCT cicid) AS entry_count,
       min(biryear) AS earliest_birth_year, max(biryear) AS latest_birth_year,
       count(DISTINCT gender) FILTER (gender IN ('F', 'M')) = 2 AS both_genders
FROM records
WHERE admnum > 0
GROUP BY admnum
HAVING entry_count > 1 AND (both_genders OR latest_birth_year::BIGINT - earliest_birth_year > 1)
