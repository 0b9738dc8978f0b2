SELECT source_file, rec_read, null_key_rows,
       rec_read - null_key_rows - coalesce(saved, 0) AS repeated_rows,
       coalesce(saved, 0) AS rec_saved, coalesce(saved, 0) = rec_read AS complete
FROM (SELECT source_file, count(*) AS rec_read, count(*) - count(cicid) AS null_key_rows
      FROM typed_rows GROUP BY ALL)
LEFT JOIN (SELECT source_file, count(*) AS saved FROM records GROUP BY ALL) USING (source_file)
