SELECT cicid, source_file, array_to_string(faults, ',') AS reasons, len(faults)::INT AS fault_count
FROM (
    SELECT *, list_filter([
        if(cicid IS NULL, 'cicid', NULL),
        if(bad_i94addr IS NOT NULL, 'i94addr', NULL),
        if(bad_i94res IS NOT NULL, 'i94res', NULL),
        if(bad_i94mode IS NOT NULL, 'i94mode', NULL),
        if(bad_i94visa IS NOT NULL, 'i94visa', NULL),
        if(bad_visatype IS NOT NULL, 'visatype', NULL),
        if(bad_i94port IS NOT NULL, 'i94port', NULL),
        if(bad_arrdate IS NOT NULL OR arrdate IS NULL, 'arrdate', NULL),
        if(bad_depdate IS NOT NULL, 'depdate', NULL)], lambda name: name IS NOT NULL) AS faults
    FROM keyed_rows)
WHERE len(faults) > 0
