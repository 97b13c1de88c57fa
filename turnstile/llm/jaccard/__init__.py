"""Exact Jaccard self-join on word shingles. See ``join`` for the entry points."""
