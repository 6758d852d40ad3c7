"""Helpers for building test DataFrames and comparing results with reference implementations."""

import csv
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.operators.features import assemble


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_records(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_records(records) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in record
        )
        return [(value is not None, value) for value in rounded]

    return sorted(records, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else _sort_records(data)
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-9) if both_floats else a == b, (
                actual_row,
                expected_row,
            )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def make_examples_df(
    spark, vectors, labels=None, start_index: int = 0, **columns
) -> DataFrame:
    """Build an examples DataFrame from a matrix, numbering names in row order from ``start_index``."""
    vectors = np.asarray(vectors, float).reshape(len(vectors), -1)
    features = {f"x{i}": values for i, values in enumerate(vectors.T)}
    data = {
        "name": [f"e{start_index + i:06d}" for i in range(len(vectors))],
        "label": np.asarray(
            np.zeros(len(vectors)) if labels is None else labels, np.int32
        ),
        **columns,
    }
    df = spark.createDataFrame(pa.table(data | features))
    return assemble(df, "name", list(features), carry=["label", *columns])


def collect_arrays(df: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect the given columns as NumPy arrays, ordered by ``name``."""
    table = df.toArrow().sort_by("name")
    return [np.array(table[column].to_pylist()) for column in columns]


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return float(np.mean((positive > negative) + 0.5 * (positive == negative)))


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse ``content`` with Python's CSV reader, skipping a leading BOM and empty lines."""
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(lines) if record]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
