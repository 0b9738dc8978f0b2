WITH values_by_field AS (
    SELECT source_file, unnest([
        {field: 'addr', missing: i94addr IS NULL, bad: bad_i94addr, repaired: true},
        {field: 'resid', missing: i94res IS NULL, bad: bad_i94res, repaired: true},
        {field: 'arrival_modes', missing: i94mode IS NULL, bad: bad_i94mode, repaired: true},
        {field: 'visa_categories', missing: i94visa IS NULL, bad: bad_i94visa, repaired: true},
        {field: 'visa_types', missing: visatype IS NULL, bad: bad_visatype, repaired: true},
        {field: 'ports', missing: i94port IS NULL, bad: bad_i94port, repaired: true},
        {field: 'arrival_date', missing: arrdate IS NULL, bad: bad_arrdate,
         repaired: arr_date IS NOT NULL},
        {field: 'depart_date', missing: depdate IS NULL, bad: bad_depdate,
         repaired: dep_date IS NOT NULL}], recursive := true)
    FROM keyed),
unlisted AS (SELECT dimension FROM defaults ANTI JOIN members USING (dimension, member_id))
SELECT source_file, field, count(*) FILTER (missing) AS null_before,
       count(*) FILTER (bad IS NOT NULL OR missing AND field IN (FROM unlisted)) AS incorrect,
       count(*) FILTER (NOT repaired) AS null_after
FROM values_by_field
GROUP BY source_file, field
