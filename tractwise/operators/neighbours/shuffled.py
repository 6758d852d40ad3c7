"""Shuffle-based k-NN join for training sets of any size.

It follows the Voronoi partitioning scheme of Lu, Shen, Chen and Ooi (2012):

1. Training rows are partitioned into cells of feature space.
2. Each query searches its home cell. The k-th distance found there is a radius that contains all
   its true neighbours. If no other cell intersects this radius, the query is done.
3. The remaining queries probe the nearest few intersecting cells, which tightens their radius.
4. They then probe the cells still within the radius and keep the top k of all hits.

Each task's work is bounded on both sides of the join: oversized cells are split into shards, and
visits to hot shards are salted. Blocks are built once, and queries are shuffled to other cells in
serialized batches (see ``parties``).
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tractwise.operators.joins import LookupTable, salted_cogroup
from tractwise.operators.neighbours.block import (
    STORED_BLOCK_SCHEMA,
    Block,
    as_points,
    neighbours_field,
    drop_excess_duplicates,
)
from tractwise.operators.neighbours.cell_map import CellMap
from tractwise.operators.neighbours.parties import (
    DONE,
    HIT_SCHEMA,
    QUERY_PART_SCHEMA,
    VISIT,
    WAITING,
    SearchPipeline,
    disband,
)
from tractwise.runtime import materialize

# Number of feature values per block on each side of the join (32 MB).
BLOCK_VALUES = 1 << 22

# A query may get a neighbour list from every block. These are the approximate limits on the lists
# merged at once and on the total hits in those lists, which determines the query batch size.
_MERGED_LISTS = 256
_MERGED_HITS = 1 << 20

# Pack the cell and shard into a single block ID.
_BLOCK_ID_SQL = "shiftleft(bigint(_cell), 32) + _shard AS _block"

_PIECES = from_arrow_schema(QUERY_PART_SCHEMA)
_HITS = from_arrow_schema(HIT_SCHEMA)


class ShuffledSearch:
    """Checkpoints the training rows by cell and shuffles queries to their candidate cells."""

    def __init__(
        self, train: DataFrame, k: int, rows: int, width: int, block_rows: int | None
    ):
        self._k = k
        block_rows = block_rows or max(2, BLOCK_VALUES // max(width, 2 * k, 32))
        # Balance assignment cost (linear in cell count) against search cost (linear in cell size).
        self._cell_rows = min(math.ceil(32 * math.sqrt(rows)), block_rows // 2)
        self._cells = CellMap(train, rows, width, self._cell_rows)
        self._blocks = math.ceil(rows / self._cell_rows)

        points = materialize(
            as_points(self._cells.locate(drop_excess_duplicates(train, k)), "_cell")
        )
        shard_counts = points.groupBy("_cell").agg(
            F.ceil(F.count("*") / block_rows).alias("_shards")
        )
        self._shards = LookupTable(materialize(shard_counts), "_cell")
        shard_sql = "pmod(xxhash64(neighbour), _shards) AS _shard"
        by_block = (
            self._shards.join(points)
            .selectExpr("*", shard_sql, _BLOCK_ID_SQL)
            .groupBy("_block")
        )
        self._stored = materialize(
            by_block.applyInArrow(lambda rows: Block.store(rows), STORED_BLOCK_SCHEMA)
        )
        self._field = neighbours_field(points)
        self._nowhere = Block(to_arrow_schema(points.schema).empty_table())

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the queries with ``neighbours`` in place of ``features`` and ``_probes``."""
        passthrough = queries.drop("features", "_probes").schema
        cells = self._cells
        batch_size = max(
            1, _MERGED_HITS // (self._k * min(self._blocks, _MERGED_LISTS))
        )
        pipeline = SearchPipeline(
            self._k,
            cells.regions,
            cells.is_nested,
            batch_size,
            passthrough.names,
            self._nowhere,
        )
        home_parts = materialize(self._search_at_home(queries, pipeline))
        probed_parts = materialize(
            self._search_elsewhere(home_parts, pipeline, pipeline.go_on)
        )
        parts = home_parts.union(probed_parts)
        if not _filter_by_role(probed_parts, VISIT).isEmpty():
            parts = parts.union(
                self._search_elsewhere(probed_parts, pipeline, pipeline.finish)
            )
        completed = _filter_by_role(parts, DONE).select("_rows")
        return completed.mapInArrow(disband, StructType([*passthrough, self._field]))

    def _search_at_home(
        self, queries: DataFrame, pipeline: SearchPipeline
    ) -> DataFrame:
        """Search the home cell's first shard and return the initial ``QUERY_PART_SCHEMA`` rows.

        Each query also gets a unique ID, ``_query``, which is checkpointed to keep it stable.
        """
        with_ids = self._cells.locate(queries).withColumn(
            "_query", F.monotonically_increasing_id()
        )
        located = self._shards.join(materialize(with_ids), "left")
        visits = located.selectExpr("*", "0 AS _shard", _BLOCK_ID_SQL)
        # A route may list every region, so more regions means fewer queries per task.
        queries_per_task = min(
            self._cell_rows, BLOCK_VALUES // len(self._cells.regions)
        )
        cogrouped = salted_cogroup(
            visits, self._stored, "_block", queries_per_task, row_id="_query"
        )
        return cogrouped.applyInArrow(
            lambda rows, block: pipeline.start(rows, block), _PIECES
        )

    def _search_elsewhere(
        self, parts: DataFrame, pipeline: SearchPipeline, merge_hits: Callable
    ) -> DataFrame:
        """Search the remaining shards of the visited regions, then run ``merge_hits`` per batch."""
        visits = (
            self._shards.join(self._cells.descend(_filter_by_role(parts, VISIT)))
            .withColumn("_shard", F.expr("explode(sequence(0, _shards - 1))"))
            .filter("_shard > 0 OR _cell != _home")
            .selectExpr("_party", "_size", "_rows", _BLOCK_ID_SQL)
        )
        size = F.col("_size")
        cogrouped = salted_cogroup(
            visits, self._stored, "_block", self._cell_rows, "_party", size
        )
        hits_df = cogrouped.applyInArrow(
            lambda batches, block: pipeline.visit(batches, block), _HITS
        )
        num_groups = self._blocks
        while (num_groups := math.ceil(num_groups / _MERGED_LISTS)) > 1:
            grouped = hits_df.withColumn(
                "_group", F.expr(f"pmod(xxhash64(_block), {num_groups})")
            )
            grouped = grouped.groupBy("_party", "_group")
            hits_df = grouped.applyInArrow(lambda hits: pipeline.thin(hits), _HITS)
        cogrouped = (
            _filter_by_role(parts, WAITING)
            .groupBy("_party")
            .cogroup(hits_df.groupBy("_party"))
        )
        return cogrouped.applyInArrow(
            lambda batch, hits: merge_hits(batch, hits), _PIECES
        )


def _filter_by_role(parts: DataFrame, role: int) -> DataFrame:
    return parts.filter(F.col("_role") == role)
