"""Distributed training and scoring of trees that need not fit in a single process.

The approach follows Panda, Herbach, Basu and Bayardo (2009):

1. Features are binned, and examples with the same bins and label are merged into one weighted row.
2. Large nodes are split using histograms aggregated by Spark, in one pass per level shared by
   several groves (batches of trees). These few nodes form a tree's top subtree, or crown.
3. The examples of each smaller node are shuffled to one task, which builds the subtree below it.
4. Subtrees are stored in a DataFrame. For scoring, rows are routed through the top subtrees, and
   those that reach the same leaf are packed into one chunk and joined to that leaf's subtree.

Distributed and task-local splitting are equivalent: both use all of a node's examples.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.arrays import as_matrix
from tractwise.functions.schema import quoted
from tractwise.models.base import num_training_partitions
from tractwise.models.nodes import (
    VOTE_SCALE,
    NODE_DTYPE,
    SPLIT_DTYPE,
    TreeBuilder,
    bin_type,
    descend,
    route_rows_to_leaves,
    to_bins,
)
from tractwise.operators.joins import salted_cogroup
from tractwise.operators.splits import draw_sample
from tractwise.runtime import run_concurrently, materialize, ship_package

# Per-task row limits for building a subtree and (approximately) for scoring in one call.
BRANCH_ROWS = 1 << 16
_SCORED_ROWS = 1 << 18

# Scoring routes rows in blocks and aggregates their votes for this many trees at a time.
_ROUTING_BATCH_ROWS = 1 << 15
_TREES_PER_AGGREGATION = 25

# Up to this depth, computing histograms for every node is cheaper than shuffling the rows.
_SHALLOW_DEPTH = 8

_EXAMPLES_PER_TASK = 1 << 20
_EDGE_SAMPLE_ROWS = 10_000
_BRANCHES_PER_FILE = 64

# A part ID encodes the tree ID and either the leaf where the subtree is rooted or _TOP_SUBTREE_ID.
_PARTS_PER_TREE = 1 << 32
_TOP_SUBTREE_ID = _PARTS_PER_TREE - 1
_PARTS_SCHEMA = "part bigint, nodes binary"

_VOTE_DTYPE = np.dtype([("row", "<i8"), ("vote", "<i8")])

# Bootstrapping and feature sampling use independent random streams from the same seed.
_BOOTSTRAP, _FEATURES = 1, 2

Batches = Iterator[pa.RecordBatch]
BinEdges = list[list[float]]


def compute_bin_edges(
    train_df: DataFrame, num_rows: int, max_bins: int, seed: int
) -> BinEdges:
    """Compute each feature's split points between all distinct sampled values, or at quantiles."""
    sample_df = draw_sample(
        train_df, max(max_bins**2, _EDGE_SAMPLE_ROWS), num_rows, seed
    )
    edges = []
    for column in as_matrix(sample_df.select("features").toArrow()["features"]).T:
        values, counts = np.unique(column, return_counts=True)
        bin_ends = np.arange(len(values) - 1)
        if len(values) > max_bins:
            bin_ends = _quantile_boundaries(counts, max_bins)
        midpoints = values[bin_ends] / 2 + values[bin_ends + 1] / 2
        edges.append(
            np.where(
                midpoints < values[bin_ends + 1], midpoints, values[bin_ends]
            ).tolist()
        )
    return edges


def _quantile_boundaries(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin end indices, dividing remaining rows evenly so a frequent value uses one bin."""
    cumulative = np.cumsum(counts)
    bin_ends = []
    start = 0
    while num_bins > 1 and start < len(counts) - 1:
        assigned = cumulative[start] - counts[start]
        start += (
            np.abs(
                cumulative[start:-1] - assigned - (cumulative[-1] - assigned) / num_bins
            ).argmin()
            + 1
        )
        bin_ends.append(start - 1)
        num_bins -= 1
    return np.array(bin_ends, np.intp)


def build_binned_blocks(train_df: DataFrame, edges: BinEdges) -> DataFrame:
    """Bin the examples and checkpoint them in bounded-size blocks with a deterministic order."""
    ship_package(train_df.sparkSession)

    @F.arrow_udf("binary")
    def bin_features(vectors: pa.Array) -> pa.Array:
        return _encode_bins(to_bins(as_matrix(vectors), edges))

    def pack_partition(batches: Batches) -> Batches:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(non_empty_batches)
            labels = table["label"].to_numpy()
            rows = np.empty(table.num_rows, _example_dtype(edges))
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("Labels must be 0 or 1")
            rows["bins"], rows["label"] = _decode_bins(table["bins"], edges), labels
            rows["weight"] = table["count"].to_numpy()
            yield pa.record_batch(
                {"block": [table["block"][0].as_py()], "rows": [rows.tobytes()]}
            )

    binned_df = train_df.select(bin_features("features").alias("bins"), "label")
    counts_df = materialize(binned_df.groupBy("bins", "label").count())
    return materialize(
        counts_df.repartition(num_training_partitions(counts_df.count()), "bins")
        .sortWithinPartitions("bins", "label")
        .withColumn("block", F.spark_partition_id())
        .mapInArrow(pack_partition, "block bigint, rows binary")
    )


def _example_dtype(edges: BinEdges, weight_bytes: int = 8) -> np.dtype:
    bins_field = ("bins", bin_type(edges), (len(edges),))
    return np.dtype([bins_field, ("label", "u1"), ("weight", f"<i{weight_bytes}")])


def _visit(edges: BinEdges) -> np.dtype:
    return np.dtype([("row", "<i8"), ("bins", bin_type(edges), (len(edges),))])


def _unpack(chunks: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(chunk.as_buffer() for chunk in chunks), dtype)


def _encode_bins(bins: np.ndarray) -> pa.Array:
    offsets = np.arange(len(bins) + 1, dtype=np.int32) * (bins.shape[1] * bins.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(bins.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bins), buffers)


def _decode_bins(column: pa.ChunkedArray, edges: BinEdges) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), bin_type(edges)).reshape(
        -1, len(edges)
    )


@dataclass(frozen=True)
class Growth:
    """Trains a forest's trees on ``size`` examples packed by ``build_binned_blocks``."""

    edges: BinEdges
    size: int
    depth: int
    seed: int

    def groves(
        self,
        blocks_df: DataFrame,
        tree_ranges: Sequence[range],
        max_resident_nodes: int,
    ) -> list["ForestGrove"]:
        """Train one grove per range of tree IDs, building all top subtrees in shared passes."""
        spark = blocks_df.sparkSession
        tree_ids = [tree_id for ids in tree_ranges for tree_id in ids]
        crowns = {tree_id: self._crown(tree_id) for tree_id in tree_ids}
        bootstrap_df = self._bootstrap(blocks_df, tree_ids)
        coalesced_df = bootstrap_df.coalesce(spark.sparkContext.defaultParallelism)
        while active_crowns := {
            tree_id: crown for tree_id, crown in crowns.items() if len(crown.buds)
        }:
            for tree_id, splits in self._next_level(
                coalesced_df, active_crowns
            ).collect():
                crowns[tree_id].split(np.frombuffer(splits, SPLIT_DTYPE))
        crown_groups = (
            {tree_id: crowns[tree_id] for tree_id in ids} for ids in tree_ranges
        )
        jobs = (
            partial(self._grove, bootstrap_df, group, max_resident_nodes)
            for group in crown_groups
        )
        return run_concurrently(spark, *jobs)

    def _grove(
        self,
        blocks_df: DataFrame,
        crowns: dict[int, TreeBuilder],
        max_resident_nodes: int,
    ) -> "ForestGrove":
        """Build the subtrees below ``crowns`` and collect them to the driver if small enough."""
        top_subtrees = {
            _part(tree_id, _TOP_SUBTREE_ID): crown.nodes
            for tree_id, crown in crowns.items()
        }
        data = {
            "part": list(top_subtrees),
            "nodes": [nodes.tobytes() for nodes in top_subtrees.values()],
        }
        parts = blocks_df.sparkSession.createDataFrame(pa.table(data)).coalesce(1)
        num_nodes = sum(map(len, top_subtrees.values()))
        if any(crown.stems for crown in crowns.values()):
            subtrees_df = materialize(self._branches(blocks_df, crowns))
            parts = parts.union(subtrees_df.drop("gains"))
            stats_df = subtrees_df.select("part", "gains", F.length("nodes"))
            for part_id, gains, num_bytes in sorted(stats_df.collect()):
                crowns[part_id // _PARTS_PER_TREE].gains += gains
                num_nodes += num_bytes // NODE_DTYPE.itemsize - 1
        importances = sum(
            crown.gains / (crown.gains.sum() or 1) for crown in crowns.values()
        )
        grove = ForestGrove(
            len(crowns), num_nodes, importances.tolist(), self.edges, parts
        )
        return (
            replace(grove, resident=_collect_parts(parts))
            if num_nodes <= max_resident_nodes
            else grove
        )

    def _sapling(
        self, tree_id: int, subtree_id: int, depth: int, max_subtree_rows: int = 0
    ) -> TreeBuilder:
        num_bins = max(map(len, self.edges)) + 1
        return TreeBuilder(
            len(self.edges),
            num_bins,
            depth,
            (self.seed, _FEATURES, tree_id, subtree_id),
            max_subtree_rows,
        )

    def _crown(self, tree_id: int) -> TreeBuilder:
        max_subtree_rows = BRANCH_ROWS if self.depth > _SHALLOW_DEPTH else 0
        crown = self._sapling(tree_id, _TOP_SUBTREE_ID, self.depth, max_subtree_rows)
        if self.size <= BRANCH_ROWS:
            crown.leave_root()
        return crown

    def _bootstrap(self, blocks_df: DataFrame, tree_ids: list[int]) -> DataFrame:
        """Checkpoint the blocks with ``draws``, the bootstrap weight of each row for each tree.

        Each example has a Poisson(1) weight, so a row representing n examples gets Poisson(n).
        """

        def sample_weights(batches: Batches) -> Batches:
            for block in (row for batch in batches for row in batch.to_pylist()):
                counts = np.frombuffer(block["rows"], _example_dtype(self.edges))[
                    "weight"
                ].astype(float)
                tree_weights = []
                for tree_id in tree_ids:
                    seed = (self.seed, _BOOTSTRAP, tree_id, block["block"])
                    weights = np.random.default_rng(seed).poisson(counts)
                    tree_weights.append(
                        weights.astype(np.min_scalar_type(-1 - weights.max()))
                    )
                data = {
                    "trees": [tree_ids],
                    "draws": [np.stack(tree_weights).tobytes()],
                }
                yield pa.record_batch({"rows": [block["rows"]], **data})

        schema = "rows binary, trees array<bigint>, draws binary"
        return materialize(blocks_df.mapInArrow(sample_weights, schema))

    def _samples(
        self, batches: Batches, crowns: dict[int, TreeBuilder]
    ) -> Iterator[tuple]:
        """Yield each block's binned feature columns, labels and bootstrap weights by tree ID."""
        for batch in batches:
            for packed_rows, tree_ids, packed_weights in zip(
                batch["rows"], batch["trees"], batch["draws"]
            ):
                rows = np.frombuffer(
                    packed_rows.as_buffer(), _example_dtype(self.edges)
                )
                weight_bytes = packed_weights.as_buffer().size // (
                    len(tree_ids) * len(rows)
                )
                weights = np.frombuffer(packed_weights.as_buffer(), f"<i{weight_bytes}")
                weights_by_tree = dict(
                    zip(tree_ids.as_py(), weights.reshape(len(tree_ids), -1))
                )
                selected_weights = {
                    tree_id: weights_by_tree[tree_id] for tree_id in crowns
                }
                yield rows["bins"].T.copy(), rows["label"].copy(), selected_weights

    def _next_level(
        self, blocks_df: DataFrame, crowns: dict[int, TreeBuilder]
    ) -> DataFrame:
        """Return the best ``splits`` for the frontier nodes of each ``tree``."""

        def compute_histograms(batches: Batches) -> Batches:
            totals = {}
            for columns, labels, weights_by_tree in self._samples(batches, crowns):
                for tree_id, weights in weights_by_tree.items():
                    counts = crowns[tree_id].histograms(columns, labels, weights)
                    totals[tree_id] = totals.get(tree_id, 0) + counts
            for tree_id, counts in totals.items():
                data = {"shape": [counts.shape], "counts": [counts.tobytes()]}
                yield pa.record_batch({"tree": [tree_id], **data})

        def find_best_splits(histograms: pa.Table) -> pa.Table:
            tree_id = histograms["tree"][0].as_py()
            shape = histograms["shape"][0].as_py()
            counts = sum(
                np.frombuffer(packed.as_py()) for packed in histograms["counts"]
            )
            splits = crowns[tree_id].best_splits(counts.reshape(shape))
            return pa.table({"tree": [tree_id], "splits": [splits.tobytes()]})

        histograms_df = blocks_df.mapInArrow(
            compute_histograms, "tree bigint, shape array<bigint>, counts binary"
        )
        return histograms_df.groupBy("tree").applyInArrow(
            find_best_splits, "tree bigint, splits binary"
        )

    def _branches(
        self, blocks_df: DataFrame, crowns: dict[int, TreeBuilder]
    ) -> DataFrame:
        """Build each subtree below ``crowns`` and return its ``part``, ``nodes`` and ``gains``."""

        def route_examples(batches: Batches) -> Batches:
            for columns, labels, weights_by_tree in self._samples(batches, crowns):
                weight_bytes = max(
                    weights.itemsize for weights in weights_by_tree.values()
                )
                rows = np.empty(len(labels), _example_dtype(self.edges, weight_bytes))
                rows["bins"], rows["label"] = columns.T, labels
                for tree_id, weights in weights_by_tree.items():
                    rows["weight"], crown = weights, crowns[tree_id]
                    routed = route_rows_to_leaves(
                        crown.nodes, columns, np.flatnonzero(weights > 0), crown.stems
                    )
                    if chunks := {
                        _part(tree_id, leaf): rows.take(indices).tobytes()
                        for leaf, indices in routed
                    }:
                        data = {"part": list(chunks), "rows": list(chunks.values())}
                        data["weight_bytes"] = [weight_bytes] * len(chunks)
                        yield pa.record_batch(data)

        def build_subtree(chunks: pa.Table) -> pa.Table:
            tree_id, subtree_id = divmod(chunks["part"][0].as_py(), _PARTS_PER_TREE)
            dtypes = (
                _example_dtype(self.edges, size)
                for size in chunks["weight_bytes"].to_pylist()
            )
            arrays = list(map(np.frombuffer, chunks["rows"].to_pylist(), dtypes))
            bins, labels, weights = (
                np.concatenate([array[field] for array in arrays])
                for field in arrays[0].dtype.names
            )
            subtree = self._sapling(
                tree_id, subtree_id, crowns[tree_id].stems[subtree_id]
            )
            subtree.grow(bins, labels, weights.astype(float))
            data = {"nodes": [subtree.nodes.tobytes()], "gains": [subtree.gains]}
            return pa.table({"part": chunks["part"][:1], **data})

        parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
        num_samples = self.size * len(crowns)
        num_partitions = max(
            math.ceil(num_samples / _EXAMPLES_PER_TASK),
            min(parallelism, num_samples // BRANCH_ROWS),
        )
        routed_df = blocks_df.mapInArrow(
            route_examples, "part bigint, rows binary, weight_bytes bigint"
        )
        by_part = routed_df.repartition(num_partitions, "part").groupBy("part")
        return by_part.applyInArrow(
            build_subtree, f"{_PARTS_SCHEMA}, gains array<double>"
        )


def _part(tree_id: int, subtree_id: int) -> int:
    return tree_id * _PARTS_PER_TREE + subtree_id


def _collect_parts(parts: DataFrame) -> dict[int, np.ndarray]:
    return {
        part_id: np.frombuffer(nodes, NODE_DTYPE) for part_id, nodes in parts.collect()
    }


def _collect_top_subtrees(parts: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    subtrees = (
        (*divmod(part_id, _PARTS_PER_TREE), nodes) for part_id, nodes in parts.items()
    )
    return {
        tree_id: nodes
        for tree_id, subtree_id, nodes in subtrees
        if subtree_id == _TOP_SUBTREE_ID
    }


@dataclass(frozen=True)
class ForestGrove:
    """A batch of trees, stored in the ``parts`` DataFrame with one row per subtree.

    Small groves are also cached in memory as ``resident``. ``importances`` are summed over trees.
    """

    kind: ClassVar[str] = "ForestGrove"

    trees: int
    nodes: int
    importances: list[float]
    edges: BinEdges
    parts: DataFrame
    resident: dict[int, np.ndarray] | None = None

    def save(self, path: str) -> None:
        """Write the parts as Parquet, in files that are small enough to be read in one batch."""
        writer = self.parts.write.option("maxRecordsPerFile", _BRANCHES_PER_FILE)
        writer.parquet(path, mode="overwrite")

    @classmethod
    def load(
        cls, parts: DataFrame, max_resident_nodes: int, **metadata
    ) -> "ForestGrove":
        """Restore a grove from its saved ``parts`` and ``metadata``."""
        resident = (
            _collect_parts(parts) if metadata["nodes"] <= max_resident_nodes else None
        )
        return cls(**metadata, parts=parts, resident=resident)

    @classmethod
    def together(cls, groves: Sequence["ForestGrove"]) -> "ForestGrove":
        """Merge groves of the same forest so that scoring needs only one join."""
        return cls(
            sum(grove.trees for grove in groves),
            sum(grove.nodes for grove in groves),
            np.sum([grove.importances for grove in groves], axis=0).tolist(),
            groves[0].edges,
            reduce(DataFrame.unionByName, (grove.parts for grove in groves)),
        )

    def add_votes(self, df: DataFrame) -> DataFrame:
        """Add each tree's class-1 probability for the row's ``features`` to ``_votes``."""
        scored_df = self._vote_in_place(df) if self.resident else self._vote_by_join(df)
        votes = F.col("_votes") + F.col("_vote") / VOTE_SCALE
        return scored_df.withColumn("_votes", votes).select(*map(quoted, df.columns))

    def _vote_in_place(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        edges = self.edges
        broadcast_parts = df.sparkSession.sparkContext.broadcast(self.resident)

        @F.arrow_udf("bigint")
        def compute_votes(vectors: pa.Array) -> pa.Array:
            parts = broadcast_parts.value
            bins = to_bins(as_matrix(vectors, allow_infinite=True), edges)
            total = np.zeros(len(bins), np.int64)
            for tree_id, crown in _collect_top_subtrees(parts).items():
                leaves = descend(crown, bins)
                votes = crown["vote"].copy()[leaves]
                for node_id in range(len(crown)):
                    if (subtree := parts.get(_part(tree_id, node_id))) is not None:
                        in_subtree = leaves == node_id
                        votes[in_subtree] = subtree["vote"][
                            descend(subtree, bins[in_subtree])
                        ]
                total += votes
            return pa.array(total)

        return df.withColumn("_vote", compute_votes("features"))

    def _vote_by_join(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        is_top_subtree = F.col("part") % _PARTS_PER_TREE == _TOP_SUBTREE_ID
        edges = self.edges
        crowns = _collect_top_subtrees(
            _collect_parts(self.parts.filter(is_top_subtree))
        )

        def compute_votes(chunks: pa.Table, matched_parts: pa.Table) -> pa.Table:
            packed_votes = []
            if chunks.num_rows:
                tree_id, leaf = divmod(chunks["part"][0].as_py(), _PARTS_PER_TREE)
                subtree = crowns[tree_id][leaf : leaf + 1]
                if matched_parts.num_rows:
                    subtree = _unpack(matched_parts["nodes"], NODE_DTYPE)
                rows = _unpack(chunks["visits"], _visit(edges))
                votes = np.empty(len(rows), _VOTE_DTYPE)
                votes["row"] = rows["row"]
                votes["vote"] = subtree["vote"][descend(subtree, rows["bins"])]
                offsets = chunks["size"].to_numpy().cumsum()
                packed_votes = [
                    chunk.tobytes() for chunk in np.split(votes, offsets[:-1])
                ]
            votes_array = pa.array(packed_votes, pa.binary())
            return pa.table(
                {"part": chunks["part"], "block": chunks["block"], "votes": votes_array}
            )

        def sum_votes(chunks: pa.Table) -> pa.Table:
            votes = _unpack(chunks["votes"], _VOTE_DTYPE)
            row_ids, inverse_indices = np.unique(votes["row"], return_inverse=True)
            totals = np.zeros(len(row_ids), np.int64)
            np.add.at(totals, inverse_indices, votes["vote"])
            return pa.table({"_row": row_ids, "_vote": totals})

        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        routed_df = indexed_df.select("_row", "features").mapInArrow(
            partial(_route_rows, crowns, edges),
            "part bigint, block bigint, size bigint, visits binary",
        )
        cogrouped = salted_cogroup(
            routed_df, self.parts, "part", _SCORED_ROWS, "block", F.col("size")
        )
        votes_df = (
            cogrouped.applyInArrow(
                compute_votes, "part bigint, block bigint, votes binary"
            )
            .withColumn(
                "trees", F.expr(f"part div {_PARTS_PER_TREE * _TREES_PER_AGGREGATION}")
            )
            .groupBy("block", "trees")
            .applyInArrow(sum_votes, "_row bigint, _vote bigint")
        )
        return indexed_df.join(
            votes_df.groupBy("_row").agg(F.sum("_vote").alias("_vote")), "_row"
        )


def _route_rows(
    crowns: dict[int, np.ndarray], edges: BinEdges, batches: Batches
) -> Batches:
    """Route rows to subtrees, yielding packed rows and their count per ``block`` and ``part``."""
    for block in _visits_by_block(batches, edges):
        columns = block["bins"].T.copy()
        all_indices = np.arange(len(block))
        for tree_id, crown in crowns.items():
            leaves = np.flatnonzero(crown["left"] == 0).tolist()
            indices_by_leaf = dict(
                route_rows_to_leaves(crown, columns, all_indices, leaves)
            )
            yield pa.record_batch(
                {
                    "part": [_part(tree_id, leaf) for leaf in indices_by_leaf],
                    "block": np.full(len(indices_by_leaf), block["row"][0]),
                    "size": [len(indices) for indices in indices_by_leaf.values()],
                    "visits": [
                        block.take(indices).tobytes()
                        for indices in indices_by_leaf.values()
                    ],
                }
            )


def _visits_by_block(batches: Batches, edges: BinEdges) -> Iterator[np.ndarray]:
    buffer = np.empty(0, _visit(edges))
    for batch in filter(len, batches):
        rows = np.empty(len(batch), buffer.dtype)
        rows["row"] = batch["_row"].to_numpy()
        rows["bins"] = to_bins(as_matrix(batch["features"], allow_infinite=True), edges)
        buffer = np.concatenate([buffer, rows])
        while len(buffer) >= _ROUTING_BATCH_ROWS:
            block, buffer = np.split(buffer, [_ROUTING_BATCH_ROWS])
            yield block
    if len(buffer):
        yield buffer
