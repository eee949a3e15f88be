"""Readers for tables, component files, site archives and binary snapshots."""
