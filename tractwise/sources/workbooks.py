"""Read XLSX workbooks into a DataFrame. Executors parse the files; Spark SQL casts the cells."""

import itertools
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.functions.cells import is_one_of, parse_text, parse_integral_value
from tractwise.functions.schema import quoted
from tractwise.operators.census import with_inferred_types
from tractwise.operators.joins import lookup_join
from tractwise.runtime import materialize, ship_package
from tractwise.sources import xlsx
from tractwise.sources.files import CHUNK_BYTES, split_into_chunks, read_folder

# Columns that identify each record's source file and sheet row.
LINEAGE_COLUMNS = ("file_name", "row_no")

_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_BATCH_ROWS = 10_000


def read_workbooks(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the first sheet of each workbook at or under ``path``. Fails if any is unreadable.

    If no ``types`` are declared, the columns are the union of all files' lowercased headers.
    Types are inferred from all cells if ``types`` is None; an empty mapping keeps them as strings.
    """
    files_df = read_folder(spark, path)
    column_types = types or dict.fromkeys(_collect_column_names(files_df), "string")
    rows_df, unreadable_df = decode_workbooks(files_df, column_types)
    if failure := unreadable_df.first():
        raise ValueError(
            f"Cannot read the workbook {failure.file_name}: {failure.problem}"
        )
    rows_df = rows_df.drop(*LINEAGE_COLUMNS)
    return with_inferred_types(rows_df) if types is None else rows_df


def decode_workbooks(
    files_df: DataFrame, types: Mapping[str, str], piece_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return typed first-sheet rows, and the ``file_name`` and ``problem`` of each corrupt file.

    Rows contain ``LINEAGE_COLUMNS`` and the columns in ``types``, matched case-insensitively
    against each sheet's header. Cells that cannot be cast become null. A partially corrupt file
    contributes no rows. Large workbooks are split into chunks that are decoded in parallel.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                yield from _decode_file(name.as_py(), content.as_py(), types)

    chunks_df = split_into_chunks(
        files_df, partial(_pieces, piece_bytes=piece_bytes), piece_bytes
    )
    decoded_df = materialize(
        chunks_df.mapInArrow(decode_batches, from_arrow_schema(_DECODED_SCHEMA))
    )

    errors_df = materialize(
        decoded_df.filter("problem IS NOT NULL").select("file_name", "problem")
    )
    valid_df = lookup_join(
        decoded_df, errors_df.select("file_name"), "file_name", "left_anti"
    )
    return _cast_rows(valid_df, types), errors_df.dropDuplicates(["file_name"])


def _cast_rows(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    select_exprs, non_integral_indices = [], []
    for index, (name, data_type) in enumerate(types.items()):
        if data_type in ("int", "bigint"):
            cast_expr = f"try_cast(whole_values[{index}] AS {data_type})"
        else:
            cast_expr = parse_text(f"cells[{index}]", data_type)
            non_integral_indices.append(index)
        select_exprs.append(f"{cast_expr} AS {quoted(name)}")
    # Use a single transform: per-column expressions would generate code too large to JIT-compile.
    # 0/1 flags and non-integral columns skip the pattern matching.
    integral_values = F.expr(
        f"""transform(cells, (cell, at) -> CASE WHEN cell = '0' THEN 0 WHEN cell = '1' THEN 1
            WHEN {is_one_of("at", non_integral_indices)} THEN NULL ELSE {parse_integral_value("cell")} END)"""
    )
    return df.withColumn("whole_values", integral_values).selectExpr(
        *LINEAGE_COLUMNS, *select_exprs
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its distinct lowercase header names, if any, as ``titles``."""

    def read_header(content: bytes) -> list[str]:
        try:
            return list(_parse_header(xlsx.iter_first_sheet_rows(content)))
        except xlsx.READ_ERRORS:
            return []

    @F.arrow_udf("array<string>")
    def read_header_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [read_header(value.as_py()) for value in contents], pa.list_(pa.string())
        )

    ship_package(files_df.sparkSession)
    return files_df.select("file_name", read_header_udf("content").alias("titles"))


def _collect_column_names(files_df: DataFrame) -> list[str]:
    """Return the distinct column names across all files, in order of first occurrence."""
    headers_df = read_headers(files_df).select(
        "file_name", F.posexplode("titles").alias("at", "title")
    )
    first_seen_df = headers_df.groupBy("title").agg(
        F.min(F.struct("file_name", "at")).alias("first")
    )
    return [
        row.title for row in sorted(first_seen_df.collect(), key=lambda row: row.first)
    ]


def _parse_header(rows: Iterator[xlsx.Row]) -> dict[str, int]:
    """Consume the header row and map each lowercased name to the first column that has it."""
    _, cells = next(rows, (1, {}))
    column_numbers = {}
    for column_number, name in cells.items():
        if isinstance(name, str):
            column_numbers.setdefault(name.lower(), column_number)
    return column_numbers


def _pieces(stored: memoryview, piece_bytes: int) -> Iterator[bytes]:
    """Yield workbook chunks. On a read error, yield the whole file so the decoder reports it."""
    content = bytes(stored)
    try:
        yield from xlsx.split_workbook(content, piece_bytes)
    except xlsx.READ_ERRORS:
        yield content


def _iter_records(
    name: str, content: bytes, types: Mapping[str, str]
) -> Iterator[tuple]:
    rows = xlsx.iter_first_sheet_rows(content)
    header = _parse_header(rows)
    column_numbers = [header.get(column_name.lower()) for column_name in types]
    boolean_indices = [
        i for i, data_type in enumerate(types.values()) if data_type == "boolean"
    ]
    for row_no, cells in rows:
        values = list(map(cells.get, column_numbers))
        for i in boolean_indices:
            if not isinstance(values[i], xlsx.BooleanCell):
                values[i] = None
        yield name, row_no, values, None


def _decode_file(
    name: str, content: bytes, types: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield a workbook's rows as Arrow batches, ending with an error record if it is corrupt."""
    try:
        for batch in itertools.batched(
            _iter_records(name, content, types), _BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*batch)), schema=_DECODED_SCHEMA)
    except xlsx.READ_ERRORS as error:
        error_message = f"{type(error).__name__}: {error}"
        yield pa.record_batch(
            [[name], [None], [None], [error_message]], schema=_DECODED_SCHEMA
        )
