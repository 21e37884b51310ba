"""Workflows: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.
"""
