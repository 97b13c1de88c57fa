"""Detect and redact PII and credentials. See ``detect`` for the entry points."""
