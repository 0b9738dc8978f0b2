-- Tables that the statements beside each query build on.
WITH typed_rows AS (
    SELECT * REPLACE (
        try_cast(trunc(i94yr) AS INT) AS i94yr,
        try_cast(trunc(i94mon) AS INT) AS i94mon,
        try_cast(trunc(arrdate) AS INT) AS arrdate,
        try_cast(trunc(depdate) AS INT) AS depdate,
        try_cast(trunc(i94res) AS INT) AS i94res,
        try_cast(trunc(i94mode) AS INT) AS i94mode,
        try_cast(trunc(i94visa) AS INT) AS i94visa,
        try_cast(trunc(i94bir) AS INT) AS i94bir,
        try_cast(trunc(biryear) AS INT) AS biryear,
        try_cast(trunc(insnum) AS INT) AS insnum)
    FROM arrivals
),
typed_text_rows AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(cicid, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS cicid,
        try_cast(regexp_extract(i94yr, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS i94yr,
        try_cast(regexp_extract(i94mon, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS i94mon,
        try_cast(regexp_extract(arrdate, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS arrdate,
        try_cast(regexp_extract(depdate, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS depdate,
        try_cast(regexp_extract(i94res, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS i94res,
        try_cast(regexp_extract(i94mode, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS i94mode,
        try_cast(regexp_extract(i94visa, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS i94visa,
        try_cast(regexp_extract(i94bir, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS i94bir,
        try_cast(regexp_extract(biryear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS biryear,
        try_cast(regexp_extract(insnum, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS insnum,
        try_cast(regexp_extract(admnum, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS admnum)
    FROM arrivals_text
),
-- The text deliveries as they come out of CSV files.
csv_rows AS (
    SELECT * REPLACE (
        nullif(i94port, '') AS i94port, nullif(i94addr, '') AS i94addr,
        nullif(visatype, '') AS visatype, nullif(gender, '') AS gender,
        nullif(matflag, '') AS matflag, nullif(dtaddto, '') AS dtaddto)
    FROM typed_text_rows
    WHERE NOT starts_with(source_file, '.')
),
-- The uploaded lines with their unquoted fields, which are null if the quoting is broken.
split_lines AS (
    SELECT *, list_transform(fields, lambda field:
        translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
            CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                 THEN list_transform(
                     regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                     lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
            END AS fields
        FROM arrival_lines)
),
records AS (SELECT DISTINCT * FROM typed_rows WHERE cicid IS NOT NULL),
listed_ports AS (
    SELECT port_id, location_ir94 AS label,
           contains(location_ir94, 'Collapsed') OR contains(location_ir94, 'No PORT') AS placeholder
    FROM entry_ports
    WHERE port_id IS NOT NULL AND location_ir94 IS NOT NULL
),
web_ports AS (
    SELECT iata_code AS port_id, concat_ws(', ', name, municipality, iso_region) AS label
    FROM airport_codes
    WHERE contains(type, 'airport') AND iata_code NOT IN ('-', '0')
),
ports AS (
    SELECT port_id,
           coalesce((SELECT max(w.label) FROM web_ports w
                     WHERE w.port_id = l.port_id AND l.placeholder), l.label) AS location
    FROM listed_ports l
    UNION
    SELECT port_id, max(label) FROM web_ports
    WHERE port_id NOT IN (SELECT port_id FROM listed_ports)
    GROUP BY port_id
),
-- Every dimension key, under the raw column that refers to it.
members AS (
    SELECT DISTINCT * FROM (
        SELECT 'addr', 'i94addr', 'addr_id', addr_id FROM states
        UNION ALL SELECT 'resid', 'i94res', 'country_id', country_id FROM countries
        UNION ALL SELECT 'arrival_modes', 'i94mode', 'arr_mode_id', arr_mode_id FROM arrival_modes
        UNION ALL SELECT 'visa_categories', 'i94visa', 'visacategory_id', visacategory_id
                  FROM visa_categories
        UNION ALL SELECT 'visa_types', 'visatype', 'visatype_id', visatype_id FROM visa_types
        UNION ALL SELECT 'ports', 'i94port', 'port_id', port_id FROM ports
    ) AS t (dimension, column_name, key_column, member_id)
    WHERE member_id IS NOT NULL
),
defaults (dimension, key_column, member_id) AS (
    VALUES ('addr', 'addr_id', '99'), ('resid', 'country_id', '999'),
           ('arrival_modes', 'arr_mode_id', '9'), ('visa_categories', 'visacategory_id', '9'),
           ('visa_types', 'visatype_id', '888'), ('ports', 'port_id', '888')
),
numbered AS (
    SELECT column_name, min(member_id) AS member_id,
           try_cast(regexp_extract(member_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT)
               AS code
    FROM members
    GROUP BY ALL
),
-- Typed rows of either origin with their repaired keys and dates, and invalid values as bad_*.
conformed AS (
    SELECT t.*,
        coalesce(a.member_id, '99') AS addr_id,
        coalesce(c.member_id, '999') AS country_id,
        coalesce(m.member_id, '9') AS arr_mode_id,
        coalesce(v.member_id, '9') AS visacategory_id,
        coalesce(y.member_id, '888') AS visatype_id,
        coalesce(p.member_id, '888') AS port_id,
        CASE WHEN arrdate BETWEEN 0 AND 21000 THEN DATE '1960-01-01' + arrdate
             WHEN i94yr BETWEEN 1 AND 9999 AND i94mon BETWEEN 1 AND 12
             THEN make_date(i94yr, i94mon, 1) END AS arr_date,
        CASE WHEN depdate BETWEEN 0 AND 36525 THEN DATE '1960-01-01' + depdate END AS dep_date,
        if(a.member_id IS NULL, i94addr, NULL) AS bad_i94addr,
        if(c.member_id IS NULL, i94res::TEXT, NULL) AS bad_i94res,
        if(m.member_id IS NULL, i94mode::TEXT, NULL) AS bad_i94mode,
        if(v.member_id IS NULL, i94visa::TEXT, NULL) AS bad_i94visa,
        if(y.member_id IS NULL, visatype, NULL) AS bad_visatype,
        if(p.member_id IS NULL, i94port, NULL) AS bad_i94port,
        if(arrdate BETWEEN 0 AND 21000, NULL, arrdate::TEXT) AS bad_arrdate,
        if(depdate BETWEEN 0 AND 36525, NULL, depdate::TEXT) AS bad_depdate
    FROM (SELECT *, 'typed' AS origin FROM typed_rows UNION ALL SELECT *, 'csv' FROM csv_rows) t
    LEFT JOIN members a ON a.column_name = 'i94addr' AND a.member_id = i94addr
    LEFT JOIN numbered c ON c.column_name = 'i94res' AND c.code = i94res
    LEFT JOIN numbered m ON m.column_name = 'i94mode' AND m.code = i94mode
    LEFT JOIN numbered v ON v.column_name = 'i94visa' AND v.code = i94visa
    LEFT JOIN members y ON y.column_name = 'visatype' AND y.member_id = visatype
    LEFT JOIN members p ON p.column_name = 'i94port' AND p.member_id = i94port
),
keyed_rows AS (SELECT * FROM conformed WHERE origin = 'typed'),
keyed AS (SELECT DISTINCT * FROM keyed_rows WHERE cicid IS NOT NULL),
current_keyed AS (
    SELECT * FROM keyed QUALIFY source_file = max(source_file) OVER (PARTITION BY cicid)
),
fact AS (
    SELECT cicid, i94yr, i94mon, i94bir, biryear, gender, matflag, dtaddto, insnum, admnum,
           addr_id, country_id, arr_mode_id, visacategory_id, visatype_id, port_id,
           arr_date, dep_date, source_file
    FROM keyed
),
invalid_values AS (
    SELECT source_file, cicid, substr(flag, 5) AS column_name, raw_value
    FROM (UNPIVOT keyed ON COLUMNS('^bad_') INTO NAME flag VALUE raw_value)
),
days_of_2016 AS (SELECT DATE '2016-01-01' + range::INT AS day FROM range(366)),
port_days AS (
    WITH counted AS (
        SELECT port_id, arr_date AS day, count(*) AS n FROM keyed
        WHERE arrdate BETWEEN 0 AND 21000 AND year(arr_date) = 2016
        GROUP BY ALL)
    SELECT port_id, day AS arr_date, coalesce(n, 0) AS arrival_count
    FROM (SELECT DISTINCT port_id FROM counted) CROSS JOIN days_of_2016
    LEFT JOIN counted USING (port_id, day)
)
