"""Data quality checks for missing, malformed or inconsistent source data, and its impact."""
