"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each applies operators with default settings to the tables in :mod:`pixelfold.sources.tables`.
Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and read their
results back from it. Queries expressible in SQL have an equivalent DuckDB statement alongside.
"""
