"""Partition rows into shards of equal byte size, clustered by metadata using a k-d tree.

Each row is a point with one coordinate per metadata column. The tree is built level by level, and
every node is split along its widest dimension at the exact byte-weighted median. Spark computes
all medians of a level together by iterative histogram refinement. This needs no sorting or
collecting of rows: only the histograms, whose size is bounded, are collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tractwise.functions.arrays import group_indices_by_value
from tractwise.llm.columns import (
    ROW_STRUCT_COLUMN,
    get_column,
    nest_columns,
    unnest_columns,
)
from tractwise.operators.ranking import number_rows
from tractwise.runtime import materialize, get_shuffle_partitions

# Limits the size of the tree, which is embedded in the query plan.
MAX_SHARDS = 1 << 18

# A row's position along a dimension packs its coordinate (high bits) and a tie-breaking hash.
_COORDINATE_BITS = 26
_TIEBREAK_BITS = 36
_POSITION_UPPER_BOUND = 1 << _COORDINATE_BITS + _TIEBREAK_BITS

# A level's histogram bins are divided among its nodes, clamped to the per-node limits.
_BINS_PER_LEVEL = 1 << 18
_NODE_BIN_LIMITS = (8, 4096)


class _NodeStats(NamedTuple):
    """Total ``weight`` and per-dimension minimum and maximum positions for a set of rows."""

    weight: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def plus(self, bins: Self, indices: np.ndarray) -> Self:
        """Return these statistics merged with those of the bins at ``indices``."""
        return _NodeStats(
            self.weight + bins.weight[indices].sum(),
            np.vstack([self.lows, bins.lows[indices]]).min(axis=0),
            np.vstack([self.highs, bins.highs[indices]]).max(axis=0),
        )


@dataclass
class _SplitSearch:
    """Search state for one node's split point, which lies between ``low`` and ``high``.

    ``wanted`` is the target weight of the left child. Once the range is empty, ``low`` is the split
    threshold: positions below it go to the left child.
    """

    dimension: int
    low: int
    high: int
    wanted: int
    left: _NodeStats
    right: _NodeStats

    @classmethod
    def of(cls, stats: _NodeStats, num_leaves: int) -> Self:
        """Start a search on the widest dimension. A leaf sends all rows to its right child."""
        empty = _NodeStats(
            0,
            np.full_like(stats.lows, _POSITION_UPPER_BOUND),
            np.full_like(stats.highs, -1),
        )
        if num_leaves < 2:
            return cls(0, 0, -1, 0, empty, stats)
        widest = int(
            np.argmax((stats.highs >> _TIEBREAK_BITS) - (stats.lows >> _TIEBREAK_BITS))
        )
        target = int(stats.weight) * (num_leaves // 2) // num_leaves
        return cls(
            widest,
            int(stats.lows[widest]),
            int(stats.highs[widest]),
            target,
            empty,
            empty,
        )

    def narrow(self, bins: _NodeStats, indices: np.ndarray) -> None:
        """Narrow the search range to the bin containing the weighted median.

        If that bin has a single position, assign it to the side that gives the more balanced split.
        """
        indices = indices[np.argsort(bins.lows[indices, self.dimension])]
        cum_weights = self.left.weight + np.cumsum(bins.weight[indices])
        pivot = int(np.searchsorted(cum_weights, self.wanted))
        low, high = (
            int(ends[indices[pivot], self.dimension])
            for ends in (bins.lows, bins.highs)
        )
        left_end, right_start = pivot, pivot + 1
        if low == high:
            goes_left = bool(
                2 * (cum_weights[pivot] - self.wanted) < bins.weight[indices[pivot]]
            )
            left_end = right_start = pivot + goes_left
            low, high = low + goes_left, -1
        self.low, self.high = low, high
        self.left = self.left.plus(bins, indices[:left_end])
        self.right = self.right.plus(bins, indices[right_start:])


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_col: str = "size",
    key_col: str = "doc_id",
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive row number within the shard) columns.

    Nodes are split until each leaf holds ``target_bytes``, or ``1 / shards`` of the total bytes if
    ``shards`` is given, to within the size of the largest row. A node with an odd number of leaves
    is split in proportion to its children's leaf counts. Numeric ``dimensions`` keep their order;
    other types are treated as categorical and hashed. Width is measured as a fraction of the
    dimension's full range.

    A hash of ``key_col`` breaks ties, so a skewed value can span several shards. Rows with the same
    key and metadata get the same shard but distinct slots. Null, NaN and infinite numbers are
    treated as the minimum, a null category or key as a regular value, and a null or negative
    ``size_col`` as 0. With too few rows, some shards stay empty.
    """
    if not dimensions or target_bytes < 1:
        raise ValueError("Sharding needs a dimension and a positive target size")
    rows = nest_columns(
        df,
        weight=F.greatest(get_column(df, size_col).cast("long"), F.lit(0)),
        tie=F.shiftrightunsigned(
            F.xxhash64(get_column(df, key_col)), 64 - _TIEBREAK_BITS
        ),
        point=F.array(*(_measure(df, name) for name in dimensions)),
    )
    points = materialize(rows.select("weight", "tie", "point"))
    root = points.select(*_bounding_box_aggregates(len(dimensions))).first()
    num_leaves = max(1, -(-root.weight // target_bytes)) if shards is None else shards
    if not 1 <= num_leaves <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS}, not {num_leaves}"
        )

    root_columns = {"point": _normalise_positions(root), "node": F.lit(0)}
    rows = rows.withColumns(root_columns)
    points = points.withColumns(root_columns)
    highs = [
        (1 << _TIEBREAK_BITS if a == b else _POSITION_UPPER_BOUND) - 1
        for a, b in zip(root.lows, root.highs)
    ]
    node_stats, leaf_counts = [
        _NodeStats(root.weight, np.zeros(len(highs), np.int64), np.array(highs))
    ], [num_leaves]
    while max(leaf_counts) > 1:
        splits = list(map(_SplitSearch.of, node_stats, leaf_counts))
        _find_medians(points, splits, len(dimensions))
        rows = _assign_child_nodes(rows, splits)
        points = _assign_child_nodes(points, splits)
        node_stats = [child for split in splits for child in (split.left, split.right)]
        leaf_counts = [
            half for count in leaf_counts for half in (count // 2, count - count // 2)
        ]
    # Emit the shard from a generator so Spark does not inline every tree level into later filters.
    shard = _lookup_by_node((np.cumsum(leaf_counts) - 1).tolist(), "int")
    rows = rows.select(
        ROW_STRUCT_COLUMN, "tie", F.explode_outer(F.array(shard)).alias("shard")
    )

    num_buckets = math.ceil(16 * get_shuffle_partitions(df.sparkSession) / num_leaves)
    bucket = F.shiftright(F.col("tie") * num_buckets, _TIEBREAK_BITS)
    numbered_df = number_rows(
        rows, ["tie", F.col(ROW_STRUCT_COLUMN)[key_col]], "slot", ["shard"], bucket
    )
    return unnest_columns(numbered_df, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, under the new directory ``path``."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _measure(df: DataFrame, name: str) -> Column:
    value = get_column(df, name)
    if not isinstance(df.schema[name].dataType, NumericType):
        return F.xxhash64(value).cast("double")
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _bounding_box_aggregates(num_dimensions: int) -> list[Column]:
    """Build aggregates for the total ``weight`` and the bounding box (``lows``, ``highs``)."""
    coordinates = [F.col("point")[dim] for dim in range(num_dimensions)]
    return [
        F.zeroifnull(F.sum("weight")).alias("weight"),
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
    ]


def _normalise_positions(root: Row) -> Column:
    """Min-max scale each coordinate to a common integer range and append the tie-breaking hash."""

    def normalise(dim: int, low: float | None, high: float | None) -> Column:
        if low == high:
            return F.col("tie")
        fraction = F.try_divide(
            F.col("point")[dim] / 2 - low / 2, F.lit(high / 2 - low / 2)
        )
        coordinate = F.zeroifnull(F.floor(fraction * ((1 << _COORDINATE_BITS) - 1)))
        return F.shiftleft(coordinate, _TIEBREAK_BITS) + F.col("tie")

    return F.array(
        *(normalise(dim, *ends) for dim, ends in enumerate(zip(root.lows, root.highs)))
    )


def _lookup_by_node(values: list[int], data_type: str = "long") -> Column:
    """Look up the value for the row's ``node``. Spark constant-folds the JSON into one literal."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>")[F.col("node")]


def _split_coordinate(splits: list[_SplitSearch]) -> Column:
    return F.get("point", _lookup_by_node([split.dimension for split in splits], "int"))


def _find_medians(
    points: DataFrame, splits: list[_SplitSearch], num_dimensions: int
) -> None:
    """Refine a level's splits in place until all converge, with one aggregation per iteration."""
    while num_active := sum(split.low <= split.high for split in splits):
        num_bins = int(np.clip(_BINS_PER_LEVEL // num_active, *_NODE_BIN_LIMITS))
        offset = _split_coordinate(splits) - _lookup_by_node(
            [split.low for split in splits]
        )
        extent = _lookup_by_node([split.high - split.low for split in splits])
        histogram = (
            points.withColumns({"offset": offset, "extent": extent})
            .withColumn("bin", F.expr(f"offset div (abs(extent) div {num_bins} + 1)"))
            .groupBy(
                "node", F.expr("if(offset BETWEEN 0 AND extent, bin, NULL) AS bin")
            )
            .agg(*_bounding_box_aggregates(num_dimensions))
            .toArrow()
            .drop_null()
        )
        if not histogram.num_rows:
            return
        bounds = (np.stack(histogram[name].to_numpy()) for name in ("lows", "highs"))
        bins = _NodeStats(histogram["weight"].to_numpy(), *bounds)
        for node, indices in group_indices_by_value(
            histogram["node"].to_numpy()
        ).items():
            splits[node].narrow(bins, indices)


def _assign_child_nodes(points: DataFrame, splits: list[_SplitSearch]) -> DataFrame:
    """Assign each point to its node's left or right child according to the split threshold."""
    is_right = _split_coordinate(splits) >= _lookup_by_node(
        [split.low for split in splits]
    )
    return points.withColumn("node", 2 * F.col("node") + is_right.cast("int"))
