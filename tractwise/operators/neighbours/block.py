"""Training data blocks and per-block neighbour search, shared by both join strategies."""

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tractwise.functions.arrays import as_lists, as_matrix, iter_row_slices
from tractwise.operators.neighbours.voronoi import PointSet, TopKNeighbours
from tractwise.runtime import materialize

_NEIGHBOUR_COLUMNS = ("neighbour", "neighbour_label")

# Maximum number of planned cell probes and candidate points that a search holds in memory.
_SEARCH_ENTRIES = 1 << 18

# Frequent hashes are mapped to this many buckets, which bounds the size of the broadcast.
_COPY_BUCKETS = 1 << 16

# A serialized block is stored in numbered parts of at most _PART_BYTES bytes.
STORED_BLOCK_SCHEMA = "_block bigint, _part bigint, _bytes binary"
_PART_BYTES = 1 << 18


def drop_excess_duplicates(train: DataFrame, k: int) -> DataFrame:
    """Keep the first k identical examples by name per fold, as the rest can never be neighbours.

    Hashes are counted first, so only rows that may have excess duplicates are shuffled. Spark
    applies the limit before the shuffle, so one task never receives a huge group of duplicates.
    """
    dedup_cols = ["features", "fold"] if "fold" in train.columns else ["features"]
    hashed_df = train.withColumn("_hash", F.xxhash64(*dedup_cols))
    # Unlike modulo, a bitmask is non-nullable, so Spark does not rehash each row for a null check.
    bucket = F.col("_hash").bitwiseAND(_COPY_BUCKETS - 1).alias("_bucket")
    frequent_hashes = hashed_df.groupBy("_hash").count().filter(F.col("count") > k)
    hot_buckets = materialize(frequent_hashes.select(bucket).distinct())
    if hot_buckets.isEmpty():
        return train
    passthrough_df, candidates_df = (
        hashed_df.select("*", bucket)
        .join(F.broadcast(hot_buckets), "_bucket", how)
        .drop("_bucket")
        for how in ("left_anti", "left_semi")
    )
    dedup_window = Window.partitionBy("_hash", *dedup_cols).orderBy("name")
    ranked_df = candidates_df.withColumn("_copy", F.row_number().over(dedup_window))
    return passthrough_df.union(
        ranked_df.filter(F.col("_copy") <= k).drop("_copy")
    ).drop("_hash")


def as_points(train: DataFrame, *extra_cols: str) -> DataFrame:
    """Project examples to ``neighbour``, ``neighbour_label``, ``_point`` and optional ``_fold``."""
    fold_exprs = ["fold AS _fold"] if "fold" in train.columns else []
    point_exprs = (
        "name AS neighbour",
        "label AS neighbour_label",
        "features AS _point",
    )
    return train.selectExpr(*point_exprs, *fold_exprs, *extra_cols)


def neighbours_field(points: DataFrame) -> StructField:
    """Return the schema field for the ``Block.search`` results on these points."""
    element_type = StructType([points.schema[name] for name in _NEIGHBOUR_COLUMNS]).add(
        "distance", DoubleType()
    )
    return StructField("neighbours", ArrayType(element_type.toNullable()))


def _to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Convert vectors to a matrix in the given row ``order``, copying the data only once."""
    matrix = np.empty((len(order), len(vectors[0]) if len(order) else 0))
    output_indices = np.argsort(order)
    for chunk in filter(len, vectors.chunks):
        matrix[output_indices[: len(chunk)]] = as_matrix(chunk)
        output_indices = output_indices[len(chunk) :]
    return matrix


class Block:
    """A searchable set of training points that fits in the memory of one task."""

    def __init__(self, points: pa.Table):
        order = pc.sort_indices(points["neighbour"]).to_numpy()
        self._reported = [
            points[name].take(order).combine_chunks() for name in _NEIGHBOUR_COLUMNS
        ]
        folds = (
            points["_fold"].to_numpy()[order]
            if "_fold" in points.column_names
            else None
        )
        self._points = PointSet(_to_ordered_matrix(points["_point"], order), folds)

    @classmethod
    def store(cls, points: pa.Table) -> pa.Table:
        """Partition one ``_block`` into cells and serialize it as ``STORED_BLOCK_SCHEMA`` rows."""
        payload = pickle.dumps(cls(points), pickle.HIGHEST_PROTOCOL)
        block_id = points["_block"][0]
        parts = [
            payload[part] for part in iter_row_slices(len(payload), 1, _PART_BYTES)
        ]
        id_cols = {
            "_block": pa.repeat(block_id, len(parts)),
            "_part": np.arange(len(parts)),
        }
        return pa.table({**id_cols, "_bytes": parts})

    @staticmethod
    def restore(parts: pa.Table) -> "Block":
        """Deserialize a block from the rows produced by ``store``, which may be in any order."""
        order = np.argsort(parts["_part"].to_numpy())
        return pickle.loads(b"".join(parts["_bytes"][i].as_buffer() for i in order))

    def search(self, queries: pa.Table, k: int) -> tuple[pa.ListArray, np.ndarray]:
        """Return up to k nearest neighbours per query and the radius that bounds any better match.

        Queries need ``features`` and ``_probes``, plus ``_radius`` if another block was already
        searched. They are sorted by home cell and processed in batches.
        """
        vectors = as_matrix(queries["features"], allow_infinite=True)
        radius = np.full(len(vectors), np.inf)
        probes = queries["_probes"].to_numpy()
        if "_radius" in queries.column_names:
            radius[:] = queries["_radius"].to_numpy()
        folds = None if self._points.folds is None else queries["fold"].to_numpy()
        point_indices = np.full((len(vectors), k), -1)
        distances = np.empty((len(vectors), k))
        for indices in self._slices(vectors, k):
            batch_folds = None if folds is None else folds[indices]
            top_k = TopKNeighbours(
                vectors[indices], self._points, k, radius[indices], batch_folds
            )
            top_k.search(probes[indices])
            rank = np.arange(len(top_k.query)) - np.searchsorted(
                top_k.query, top_k.query
            )
            output_indices = indices[top_k.query], rank
            point_indices[output_indices], distances[output_indices] = (
                top_k.point,
                top_k.distance,
            )
            radius[indices] = top_k.radius

        is_match = point_indices >= 0
        fields = [column.take(point_indices[is_match]) for column in self._reported]
        matches = pa.StructArray.from_arrays(
            [*fields, distances[is_match]], [*_NEIGHBOUR_COLUMNS, "distance"]
        )
        return as_lists(is_match.nonzero()[0], matches, len(vectors)), radius

    def _slices(self, vectors: np.ndarray, k: int) -> list[np.ndarray]:
        if not (len(vectors) and self._points.members):
            return []
        cells = self._points.cells
        order = np.argsort(cells.locate(vectors), kind="stable")
        return [
            order[batch]
            for batch in iter_row_slices(
                len(order), len(cells) + 2 * k, _SEARCH_ENTRIES
            )
        ]
