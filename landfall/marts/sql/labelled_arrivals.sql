SELECT cicid, source_file,
    coalesce((SELECT min(state_name) FROM states d
              WHERE d.addr_id = f.addr_id), 'unknown') AS state_name,
    coalesce((SELECT min(country_name) FROM countries d
              WHERE d.country_id = f.country_id), 'unknown') AS country_name,
    coalesce((SELECT min(region_name) FROM countries d
              WHERE d.country_id = f.country_id), 'unknown') AS region_name,
    coalesce((SELECT min(mode_name) FROM arrival_modes d
              WHERE d.arr_mode_id = f.arr_mode_id), 'unknown') AS mode_name,
    coalesce((SELECT min(category_name) FROM visa_categories d
              WHERE d.visacategory_id = f.visacategory_id), 'unknown') AS category_name,
    coalesce((SELECT min(visa_name) FROM visa_types d
              WHERE d.visatype_id = f.visatype_id), 'unknown') AS visa_name,
    coalesce((SELECT min(location) FROM ports d WHERE d.port_id = f.port_id), 'unknown') AS location
FROM fact f
