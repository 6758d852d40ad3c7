"""DuckDB reference SQL for the ``files`` queries that can be expressed in SQL."""

from tractwise.queries.inputs_sql import state_rollup_sql

TABLE_SINK = f"""
SELECT unnest(['parquet', 'csv']) AS file_format, * EXCLUDE (n_rows)
FROM {state_rollup_sql("food_access")}"""
