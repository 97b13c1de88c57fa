"""Detect licence texts and notices in documents. See ``scan`` for the entry points."""
