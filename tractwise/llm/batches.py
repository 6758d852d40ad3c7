"""Helpers for running NumPy code over text in size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tractwise.functions.schema import quoted, require_columns
from tractwise.llm.columns import non_conflicting_names
from tractwise.runtime import ship_package

SLICE_BYTES = 1 << 20

# Added to each row's size so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64

_STREAM_BATCH_ROWS = 512


def add_batch_columns(
    df: DataFrame,
    input_column: str,
    fields: str,
    compute: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns defined by the DDL string ``fields``, without a shuffle.

    ``compute`` maps a slice of ``input_column`` to one sequence per field. Spark cannot prune
    columns through a Python UDF, so ``keep`` lists the passthrough columns (all by default).
    """
    added_schema = StructType.fromDDL(fields)
    passthrough = non_conflicting_names(
        df.columns if keep is None else keep, added_schema.names
    )
    required = list(dict.fromkeys([*passthrough, input_column]))
    require_columns(df, required)
    # PySpark mishandles dots in Python UDF column names, so use positional aliases.
    schema = StructType()
    for i, field in enumerate(
        [*(df.schema[name] for name in passthrough), *added_schema]
    ):
        schema.add(f"c{i}", field.dataType)
    types = [to_arrow_type(field.dataType) for field in added_schema]
    input_alias = f"c{required.index(input_column)}"

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_alias, slice_bytes):
            results = [
                pa.array(*pair)
                for pair in zip(compute(batch[input_alias]), types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough)], *results], schema.names
            )

    ship_package(df.sparkSession)
    aliased_df = df.select(
        *(F.col(quoted(name)).alias(f"c{i}") for i, name in enumerate(required))
    )
    return aliased_df.mapInArrow(process_partition, schema).toDF(
        *passthrough, *added_schema.names
    )


def map_groups(
    df: DataFrame,
    key: str,
    schema: str,
    process: Callable[[Iterator[dict]], Iterable[tuple]],
) -> DataFrame:
    """Map each group of rows sharing ``key`` to rows of ``schema``, streaming input and output.

    Unlike ``applyInArrow``, this does not load whole groups into memory and has negligible
    per-group overhead. The caller must ensure that each key's rows are contiguous within one
    partition. Integer lists are passed as NumPy arrays.
    """
    spark_schema = StructType.fromDDL(schema)
    names = df.columns
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, _STREAM_BATCH_ROWS):
                columns = map(_cells, batch.slice(start, _STREAM_BATCH_ROWS).columns)
                yield from (dict(zip(names, row)) for row in zip(*columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), itemgetter(key))
        for results in batched(
            (r for _, rows in groups for r in process(rows)), _STREAM_BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def _cells(column: pa.Array) -> Sequence:
    is_integer_list = pa.types.is_list(column.type) and pa.types.is_integer(
        column.type.value_type
    )
    return (
        column.to_numpy(zero_copy_only=False) if is_integer_list else column.to_pylist()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], input_column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``slice_bytes`` of ``input_column``, a string or list column."""
    for batch in batches:
        values = batch[input_column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        for start, stop in iter_bounded_ranges(sizes, slice_bytes):
            yield batch.slice(start, stop - start)


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges whose ``sizes`` sum to at most ``limit``, or that hold one item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        limit_index = np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")
        stop = max(start + 1, int(limit_index))
        yield start, stop
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each value to UTF-8 bytes. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Convert each value to a string. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
