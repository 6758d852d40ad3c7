"""Task-level steps of the shuffle-based k-NN join, which operate on batches of queries.

A query batch (identified by ``_party``) is a bounded number of queries with the same home cell.
Spark shuffles the batch, its visits to other blocks and the resulting hits as serialized parts,
rather than as one row per query and neighbour.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractwise.functions.arrays import (
    as_lists,
    as_matrix,
    pack_rows,
    group_indices_by_value,
    iter_row_slices,
    unpack_rows,
)
from tractwise.operators.neighbours.block import Block
from tractwise.operators.neighbours.voronoi import INITIAL_PROBES, Cells

# The role of a part: a completed batch, a batch waiting for hits, or a batch's visit to a region.
DONE, WAITING, VISIT = range(3)

QUERY_PART_SCHEMA = pa.schema(
    {
        "_party": pa.int64(),
        "_home": pa.int64(),
        "_role": pa.int32(),
        "_region": pa.int32(),
        "_size": pa.int64(),
        "_rows": pa.binary(),
    }
)
HIT_SCHEMA = pa.schema(
    {"_party": pa.int64(), "_block": pa.int64(), "_rows": pa.binary()}
)

_QUERY_COLUMNS = ("features", "_probes", "_radius", "fold")
_HIT_SORT_KEYS = [
    (name, "ascending") for name in ("_row", "distance", "neighbour", "neighbour_label")
]


@dataclass(frozen=True)
class SearchPipeline:
    """The steps of a search that outputs each query's ``carried`` columns and ``k`` neighbours.

    ``nowhere`` is the empty block used for cells without training rows.
    """

    k: int
    regions: Cells
    is_nested: bool
    party_size: int
    carried: list[str]
    nowhere: Block

    def start(self, queries: pa.Table, stored_block: pa.Table) -> pa.Table:
        """Search the home block, then batch queries with similar numbers of candidate regions."""
        if not queries.num_rows:
            return QUERY_PART_SCHEMA.empty_table()
        neighbours, radius = self._search(queries, stored_block)
        home_cell, region, num_shards = (
            queries[name][0].as_py() for name in ("_cell", "_region", "_shards")
        )
        unfinished_region = region if self.is_nested or (num_shards or 0) > 1 else None
        routes, parts = self._routes(queries, radius), []
        state = dict(zip(queries.column_names, queries.combine_chunks().columns))
        state = pa.table(
            state | {"neighbours": neighbours, "_radius": radius, "_onward": routes}
        )
        order = np.argsort(routes.value_lengths().to_numpy(), kind="stable")
        for batch_slice in iter_row_slices(len(order), 1, self.party_size):
            batch = state.take(order[batch_slice])
            rows, rank, regions, _ = _flatten_routes(batch)
            is_initial = rank < INITIAL_PROBES
            rows = rows[is_initial]
            regions = regions[is_initial]
            if unfinished_region is not None:
                rows = np.append(rows, np.arange(len(batch)))
                regions = np.append(regions, np.full(len(batch), unfinished_region))
            parts.append(
                self._pieces(
                    batch, home_cell, rows, regions, may_go_on=not is_initial.all()
                )
            )
        return pa.Table.from_batches(parts)

    def visit(self, visits: pa.Table, stored_block: pa.Table) -> pa.Table:
        """Search one block for the visiting batches and return one ``HIT_SCHEMA`` row per visit."""
        if not visits.num_rows:
            return HIT_SCHEMA.empty_table()
        queries = unpack_rows(visits["_rows"])
        neighbours, _ = self._search(queries, stored_block)
        hits = _flatten_neighbours(neighbours, queries["_row"].to_numpy())
        offsets = neighbours.offsets.to_numpy()[
            np.append(0, visits["_size"].to_numpy().cumsum())
        ]
        packed_hits = [
            pack_rows(hits[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table([visits["_party"], visits["_block"], packed_hits], HIT_SCHEMA)

    def thin(self, hits: pa.Table) -> pa.Table:
        """Merge a batch's ``HIT_SCHEMA`` rows into one, keeping the top k hits per query."""
        top_k = pack_rows(self._best(unpack_rows(hits["_rows"])))
        return pa.table([hits["_party"][:1], hits["_block"][:1], [top_k]], HIT_SCHEMA)

    def go_on(self, waiting: pa.Table, hits: pa.Table) -> pa.Table:
        """Merge a batch's initial hits and emit visits to the regions still within the radius."""
        batch = self._improved(waiting, hits)
        rows, rank, regions, gap = _flatten_routes(batch)
        needs_visit = (rank >= INITIAL_PROBES) & (
            gap <= batch["_radius"].to_numpy()[rows]
        )
        return pa.table(
            self._pieces(
                batch,
                waiting["_home"][0].as_py(),
                rows[needs_visit],
                regions[needs_visit],
            )
        )

    def finish(self, waiting: pa.Table, hits: pa.Table) -> pa.Table:
        """Merge a batch's final hits and mark it as done."""
        batch = self._improved(waiting, hits)
        home_cell = waiting["_home"][0].as_py()
        return pa.table(self._pieces(batch, home_cell, *np.empty((2, 0), int)))

    def _search(
        self, queries: pa.Table, stored_block: pa.Table
    ) -> tuple[pa.ListArray, np.ndarray]:
        result = (
            Block.restore(stored_block) if stored_block.num_rows else self.nowhere
        ).search(queries, self.k)
        # Workers are reused across tasks and would otherwise retain their largest block's memory.
        pa.default_memory_pool().release_unused()
        return result

    def _routes(self, queries: pa.Table, radius: np.ndarray) -> pa.ListArray:
        """Return each query's route: the other candidate regions within its radius, nearest first.

        Each entry holds a ``region`` and its ``gap``, a lower bound on the distance to it.
        """
        vectors = as_matrix(queries["features"], allow_infinite=True)
        home_regions = queries["_region"].to_numpy()
        probes = queries["_probes"].to_numpy()
        routes = []
        for rows in iter_row_slices(len(vectors), len(self.regions)):
            candidates = self.regions.within_reach(
                vectors[rows], home_regions[rows], radius[rows], probes[rows]
            )
            region = pa.array(candidates.cell, pa.int32())
            entries = pa.StructArray.from_arrays(
                [region, candidates.gap], ["region", "gap"]
            )
            routes.append(as_lists(candidates.point, entries, len(home_regions[rows])))
        return pa.concat_arrays(routes)

    def _pieces(
        self,
        batch: pa.Table,
        home_cell: int,
        rows: np.ndarray,
        regions: np.ndarray,
        may_go_on: bool = False,
    ) -> pa.RecordBatch:
        """Serialize the batch and the visits of its ``rows`` to ``regions`` as query parts.

        A batch with no visits is marked as done. A waiting batch keeps its features only if
        ``may_go_on`` is set, meaning that it may visit further regions in the next round.
        """
        batch_id = batch["_query"][0].as_py()
        parts = [(DONE, None, batch.select([*self.carried, "neighbours"]))]
        if len(rows):
            parts = [
                (WAITING, None, batch if may_go_on else batch.drop_columns("features"))
            ]
            payload = batch.select(
                [name for name in _QUERY_COLUMNS if name in batch.column_names]
            )
            payload = payload.append_column("_row", pa.array(np.arange(len(batch))))
            for region, indices in group_indices_by_value(regions).items():
                parts.append((VISIT, region, payload.take(rows[indices])))
        records = [
            (batch_id, home_cell, role, target, len(part), pack_rows(part))
            for role, target, part in parts
        ]
        return pa.record_batch(list(zip(*records)), QUERY_PART_SCHEMA)

    def _improved(self, waiting: pa.Table, hits: pa.Table) -> pa.Table:
        batch = unpack_rows(waiting["_rows"])
        if not hits.num_rows:
            return batch
        current_hits = _flatten_neighbours(
            batch["neighbours"].combine_chunks(), np.arange(len(batch))
        )
        top_k = self._best(pa.concat_tables([current_hits, unpack_rows(hits["_rows"])]))
        rows = top_k["_row"].to_numpy()
        radius = batch["_radius"].to_numpy().copy()
        is_kth = _ranks(rows) == self.k - 1
        radius[rows[is_kth]] = top_k["distance"].to_numpy()[is_kth]
        top_k = top_k.drop_columns("_row")
        fields = [column.combine_chunks() for column in top_k.columns]
        neighbours = pa.StructArray.from_arrays(fields, top_k.column_names)
        return (
            batch.drop_columns(["neighbours", "_radius"])
            .append_column("neighbours", as_lists(rows, neighbours, len(batch)))
            .append_column("_radius", pa.array(radius))
        )

    def _best(self, hits: pa.Table) -> pa.Table:
        hits = hits.combine_chunks()
        order = pc.sort_indices(
            hits, _HIT_SORT_KEYS, null_placement="at_start"
        ).to_numpy()
        return hits.take(order[_ranks(hits["_row"].to_numpy()[order]) < self.k])


def disband(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack completed query batches into one row per query."""
    for batch in filter(len, pieces):
        yield from unpack_rows(batch["_rows"]).to_batches()


def _flatten_neighbours(neighbours: pa.ListArray, rows: np.ndarray) -> pa.Table:
    """Return one row per neighbour, with its query's index in the batch as ``_row``."""
    query_rows = np.repeat(rows, neighbours.value_lengths().to_numpy())
    return pa.Table.from_struct_array(neighbours.flatten()).append_column(
        "_row", pa.array(query_rows)
    )


def _flatten_routes(batch: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten the batch's routes into parallel arrays of query row, rank, region and gap."""
    routes = batch["_onward"].combine_chunks()
    rows = routes.value_parent_indices().to_numpy()
    return (
        rows,
        _ranks(rows),
        *(field.to_numpy() for field in routes.flatten().flatten()),
    )


def _ranks(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group. ``group_ids`` must be ascending."""
    counts = np.bincount(group_ids)
    return np.arange(len(group_ids)) - np.repeat(np.cumsum(counts) - counts, counts)
