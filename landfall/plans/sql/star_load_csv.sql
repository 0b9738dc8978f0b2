SELECT cicid, i94yr, i94mon, i94bir, biryear, gender, matflag, dtaddto, insnum, admnum,
       addr_id, country_id, arr_mode_id, visacategory_id, visatype_id, port_id,
       arr_date, dep_date, source_file
FROM (SELECT DISTINCT * FROM conformed WHERE origin = 'csv' AND cicid IS NOT NULL)
