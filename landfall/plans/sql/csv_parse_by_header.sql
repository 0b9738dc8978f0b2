WITH by_name AS (
    SELECT d.source_file, d.line_no,
           list_transform(
               ['cicid', 'i94yr', 'i94mon', 'arrdate', 'depdate', 'i94res', 'i94port', 'i94mode',
                'i94addr', 'i94visa', 'visatype', 'i94bir', 'biryear', 'gender', 'matflag',
                'dtaddto', 'insnum', 'admnum'],
               lambda name: nullif(d.fields[list_position(h.names, name)], '')) AS v
    FROM split_lines d
    JOIN split_lines h ON h.source_file = d.source_file AND h.is_header AND h.fields IS NOT NULL
    WHERE NOT d.is_header AND d.line_text <> '' AND d.fields IS NOT NULL)
SELECT source_file, line_no, v[1] AS cicid, v[2] AS i94yr, v[3] AS i94mon, v[4] AS arrdate,
       v[5] AS depdate, v[6] AS i94res, v[7] AS i94port, v[8] AS i94mode, v[9] AS i94addr,
       v[10] AS i94visa, v[11] AS visatype, v[12] AS i94bir, v[13] AS biryear, v[14] AS gender,
       v[15] AS matflag, v[16] AS dtaddto, v[17] AS insnum, v[18] AS admnum
FROM by_name
