"""Maintenance jobs that update and clean up an existing data lake without a full rebuild."""
