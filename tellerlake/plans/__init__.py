"""Predefined jobs that run the library on a data directory's tables and return a DataFrame.

Every job is called as `job(spark, data_dir)`. Jobs that write tables also accept `output_dir`, the
warehouse root, which defaults to a new warehouse in the shared scratch directory.
"""
