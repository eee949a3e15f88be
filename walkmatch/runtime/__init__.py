"""Shared runtime utilities: scratch tables, size limits, skew-safe joins and file access."""
