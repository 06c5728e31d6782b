"""Reusable expressions built entirely from Spark's built-in functions.

Helpers that take and return SQL strings are intended for `selectExpr` and `summarize`, which pass a
hundred-column projection to Spark much faster than the equivalent `Column` trees.
"""
