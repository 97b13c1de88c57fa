"""Data sources: Parquet extracts, relational databases and seller upload files."""
