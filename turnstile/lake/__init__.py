"""Data lake management: the catalog database, table storage and write operations."""
