"""Batch jobs.

A job takes a session and a data folder (see ``sources.tables.DataFolder``) and returns its result.
Jobs that also write tables or reports take an ``output`` folder. Without one they write to the
scratch folder. The ``sql`` folder states many of the results once more as plain SQL.
"""
