"""The warehouse star schema and data quality checks on its feeds."""
