"""Reproduce the metrics of a legacy warehouse for migration reconciliation.

The legacy warehouse is built on one wide silver table, which keeps one document per file timestamp
and cross joins all arrays of a customer. Its fact tables therefore duplicate each entity once per
combination of its siblings and accumulate rows across extracts. Its views add more fan-out by
joining the facts to each other. This package computes the same metrics without materializing those
rows: each entity stores its duplicate count in `repeats`, which is used to weight the sums.
"""
