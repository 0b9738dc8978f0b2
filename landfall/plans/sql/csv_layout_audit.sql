WITH headers AS (
    SELECT source_file, if(line_text = '', [], coalesce(names, [])) AS header
    FROM split_lines WHERE is_header)
SELECT source_file, len(header)::INT AS header_fields, count(line_no) AS data_lines,
       count(*) FILTER (line_text = '') AS empty_lines,
       count(line_no) - count(fields) AS malformed_lines,
       count(*) FILTER (line_text <> '' AND len(fields) < len(header)) AS short_lines,
       count(*) FILTER (line_text <> '' AND len(fields) > len(header)) AS long_lines,
       coalesce(array_to_string(list_filter(
           ['admnum', 'arrdate', 'biryear', 'cicid', 'depdate', 'dtaddto', 'gender', 'i94addr',
            'i94bir', 'i94mode', 'i94mon', 'i94port', 'i94res', 'i94visa', 'i94yr', 'insnum',
            'matflag', 'visatype'],
           lambda name: NOT list_contains(header, name)), ','), '') AS missing_columns
FROM headers
LEFT JOIN (SELECT * FROM split_lines WHERE NOT is_header) USING (source_file)
GROUP BY source_file, header
