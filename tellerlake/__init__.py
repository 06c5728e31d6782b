"""Tellerlake: a retail-banking warehouse on Spark, from nested JSON extracts to risk reports."""

__version__ = "0.1.0"
