"""Incremental table maintenance with Structured Streaming.

An extract may arrive months late and must still be processed, so there are no watermarks. State is
kept in the stored tables themselves, and every micro-batch is idempotent.
"""
