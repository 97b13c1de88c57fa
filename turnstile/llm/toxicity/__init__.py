"""Compression-based toxicity scoring. See ``scoring`` for the entry points."""
