"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its main table. Jobs that write
results also take ``output_dir``; if it is omitted, they publish to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules reimplement the jobs in DuckDB
SQL as independent reference implementations for the tests.
"""
