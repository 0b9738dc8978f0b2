"""Data sources for deliveries and code lists: CSV, SAS7BDAT and Parquet files, or tables."""
