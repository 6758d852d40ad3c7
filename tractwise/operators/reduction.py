"""Reduce a table to one small NumPy-backed summary, for matrix sums that SQL cannot represent."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tractwise.functions.arrays import pack_rows
from tractwise.runtime import materialize, ship_package

Summary = TypeVar("Summary")

# Approximate maximum number of partial summaries merged by any one task or by the driver.
FAN_IN = 32


@contextmanager
def prepared_batches(
    df: DataFrame, prepare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> Iterator[RDD]:
    """Apply ``prepare`` to each batch of ``df`` and persist the result for repeated reductions.

    Spark passes the persisted batches to tasks as stored bytes, with no per-row conversion.
    Batches on a lost executor are recomputed, so ``df`` should be a checkpoint or a saved table.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"batch": [pack_rows(batch)]})
            for batch in filter(len, batches)
        )

    ship_package(df.sparkSession)
    serialized = df.mapInArrow(serialize_batches, "batch binary").rdd
    prepared = serialized.flatMap(lambda row: pa.ipc.open_stream(row.batch)).flatMap(
        prepare
    )
    try:
        yield prepared.persist(StorageLevel.DISK_ONLY)
    finally:
        prepared.unpersist()


def reduce_batches(
    df: DataFrame | RDD,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = FAN_IN,
    stored: bool = True,
) -> Summary | None:
    """Summarise every Arrow batch and tree-reduce the summaries. Return ``None`` for empty input.

    The size of a summary must not depend on the number of input rows. Counting the partitions of
    ``df`` would trigger its shuffles, so unless it is ``stored``, the summaries are checkpointed
    and their partitions are counted instead. ``df`` may also be an RDD from ``prepared_batches``.
    """

    def merge_all(summaries: Iterable[Summary]) -> Summary | None:
        summaries = iter(summaries)
        return reduce(merge, summaries, next(summaries, None))

    def emit_merged(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        if (summary := merge_all(summaries)) is not None:
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return emit_merged(summarize(batch) for batch in batches if batch.num_rows)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit_merged(
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )

    def merge_non_null(*summaries: Summary | None) -> Summary | None:
        return merge_all(summary for summary in summaries if summary is not None)

    if isinstance(df, RDD):
        depth = math.ceil(math.log(max(2, df.getNumPartitions()), fan_in))
        return df.map(summarize).treeAggregate(
            None, merge_non_null, merge_non_null, depth
        )
    ship_package(df.sparkSession)
    partials = df.mapInArrow(summarize_partition, "summary binary")
    partials = partials if stored else materialize(partials)
    num_partitions = (df if stored else partials).rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partials, "summary binary"
        )
    return merge_all(
        pickle.loads(value.as_py()) for value in partials.toArrow()["summary"]
    )
