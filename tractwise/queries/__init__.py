"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the source tables as ``<table>.parquet``. Queries that save output write to a
new directory under ``spark.checkpoint.dir``; call the jobs in ``tractwise.plans`` to set the
output path. Each ``*_sql`` module provides equivalent DuckDB SQL for its matching query module,
used as a reference in tests.
"""
