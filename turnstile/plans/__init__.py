"""The batch pipeline: bronze and silver loads, gold tables, and end-to-end orchestration."""
