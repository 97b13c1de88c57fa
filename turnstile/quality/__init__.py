"""Data quality checks and audits. The sources do not enforce keys and loads do not clean data."""
