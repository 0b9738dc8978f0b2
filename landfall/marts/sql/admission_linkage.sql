WITH RECURSIVE pairs AS (SELECT DISTINCT cicid, admnum FROM records WHERE admnum > 0),
links AS (
    SELECT DISTINCT a.admnum AS here, b.admnum AS there
    FROM pairs a JOIN pairs b ON a.cicid = b.cicid AND a.admnum <> b.admnum),
reachable AS (
    SELECT admnum, admnum AS other FROM pairs
    UNION
    SELECT admnum, there FROM reachable JOIN links ON here = other),
visitors AS (SELECT admnum, min(other) AS visitor_id FROM reachable GROUP BY admnum)
SELECT admnum, visitor_id, number_count, entry_count
FROM visitors
JOIN (SELECT visitor_id, count(DISTINCT admnum) AS number_count,
             count(DISTINCT cicid) AS entry_count
      FROM visitors JOIN pairs USING (admnum) GROUP BY visitor_id) USING (visitor_id)
