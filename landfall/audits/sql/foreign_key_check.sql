WITH found AS (
    SELECT cicid, source_file,
        (SELECT member_id FROM members
         WHERE column_name = 'i94addr' AND member_id = coalesce(i94addr, '99')) AS addr_id,
        (SELECT member_id FROM numbered
         WHERE column_name = 'i94res' AND code = coalesce(i94res, 999)) AS country_id,
        (SELECT member_id FROM numbered
         WHERE column_name = 'i94mode' AND code = coalesce(i94mode, 9)) AS arr_mode_id,
        (SELECT member_id FROM numbered
         WHERE column_name = 'i94visa' AND code = coalesce(i94visa, 9)) AS visacategory_id,
        (SELECT member_id FROM members
         WHERE column_name = 'visatype' AND member_id = coalesce(visatype, '888')) AS visatype_id,
        (SELECT member_id FROM members
         WHERE column_name = 'i94port' AND member_id = coalesce(i94port, '888')) AS port_id
    FROM records)
SELECT *, (6 - list_count([addr_id, country_id, arr_mode_id, visacategory_id, visatype_id,
                           port_id]))::INT AS unmatched
FROM found
