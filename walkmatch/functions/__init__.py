"""Expressions for similarity scores, deterministic sampling and node records.

Functions ending in ``_sql`` take and return SQL strings for use with ``selectExpr`` and ``expr``.
A SQL string needs one Py4J call, while the Column API needs several per operation. That overhead
adds up in jobs that build a new query plan for every step.
"""
