"""Row numbers and running totals over a whole table, without a single-partition sort.

Rows are split into buckets that follow the sort order. A window runs within each bucket, and the
totals of the preceding buckets, of which there are few, are added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.schema import quoted, require_columns
from tractwise.operators.columns import select_columns
from tractwise.operators.joins import lookup_join
from tractwise.runtime import materialize

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    order: Order,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each of ``measures``.

    ``bucket`` must be non-decreasing along ``order`` and should split every group evenly; ``df`` is
    then read twice. If it is omitted, range partitions serve as the buckets. They are
    checkpointed, because their sampled bounds would change on recomputation.
    """
    if bucket is None:
        partitioned = df.repartitionByRange(*by, *order)
        df = materialize(partitioned.withColumn("_bucket", F.spark_partition_id()))
    else:
        df = df.withColumn("_bucket", bucket)
    # Wrap the keys in a struct to make the join null-safe.
    df = df.withColumn("_slot", F.struct(*by, "_bucket"))

    group_window = Window.partitionBy(*(F.col("_slot")[name] for name in by))
    preceding_window = group_window.orderBy("_slot._bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy("_slot")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_slot",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_slot")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets, "_slot")
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in measures})
        .drop("_slot", "_bucket", *(f"_{name}" for name in measures))
    )


def number_rows(
    df: DataFrame,
    order: Order,
    name: str,
    by: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add the column ``name`` with each row's zero-based position within its group."""
    counted = running_totals(df, order, {"_rows": F.lit(1)}, by, bucket)
    return counted.withColumn(name, F.col("_rows") - 1).drop("_rows", "_rows_total")


def drop_rows_at(df: DataFrame, order: Order, positions: Sequence[int]) -> DataFrame:
    """Drop the rows at ``positions`` and add ``old_position`` and ``new_position`` to the rest."""
    if any(position < 0 for position in positions):
        raise ValueError("Positions count from 0")
    old_position = F.col("old_position")
    dropped = F.lit(sorted(set(positions))).cast("array<bigint>")
    return (
        number_rows(df, order, "old_position")
        .filter(~F.array_contains(dropped, old_position))
        .withColumn(
            "new_position",
            old_position - F.size(F.filter(dropped, lambda pos: pos < old_position)),
        )
    )


def label_encode(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the value's index among the sorted distinct values; nulls stay null.

    The mapping is a distributed table, so there is no limit on cardinality.
    """
    require_columns(df, [column])
    distinct_values = (
        select_columns(df, [column]).dropna(subset=quoted(column)).distinct()
    )
    codes = number_rows(distinct_values, [quoted(column)], output_col)
    return select_columns(
        lookup_join(df, codes, column, "left"), [*df.columns, output_col]
    )


def rank_report(report: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a one-based ``rank`` to a report with one row per column or candidate."""
    return report.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows of a table of any size, with their ``rank``."""
    return rank_report(df.orderBy(*order).limit(n), order)
