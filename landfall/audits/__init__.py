"""Read-only data quality reports for source files and code lists."""
