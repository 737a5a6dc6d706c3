"""Read-only data quality checks for missing, duplicate or malformed data."""
