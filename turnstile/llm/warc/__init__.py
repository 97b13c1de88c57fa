"""Indexed WARC archives with random access to records. See ``archive`` for the entry points."""
