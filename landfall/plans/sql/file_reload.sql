SELECT source_file,
       CASE WHEN arrdate BETWEEN 0 AND if(source_file = 'arrivals_2016_08.sas7bdat', 21000, 20681)
            THEN DATE '1960-01-01' + arrdate
            WHEN i94yr BETWEEN 1 AND 9999 AND i94mon BETWEEN 1 AND 12
            THEN make_date(i94yr, i94mon, 1) END AS arr_date,
       count(*) AS records
FROM records
GROUP BY ALL
