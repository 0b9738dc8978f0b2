SELECT * FROM fact WHERE source_file = 'arrivals_2016_08.sas7bdat'
