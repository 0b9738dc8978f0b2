SELECT i94yr, i94mon, count(*) AS records, count(*) FILTER (is_latest) AS entries,
       count(*) FILTER (NOT is_latest) / nullif(entries, 0) AS overcount
FROM (SELECT *, 1 = row_number() OVER (
          PARTITION BY cicid ORDER BY source_file DESC, i94yr DESC, i94mon DESC) AS is_latest
      FROM records)
GROUP BY i94yr, i94mon
