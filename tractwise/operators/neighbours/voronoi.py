"""NumPy routines that each task of the k-NN join runs on its own block of rows.

Matrix products give fast approximate distances. These are only used to prune pairs, with a margin
for rounding error, and an overflow prunes nothing. Every returned distance is computed directly
from coordinate differences.
"""

import math
from typing import NamedTuple

import numpy as np

from tractwise.functions.arrays import (
    group_indices_by_value,
    iter_row_slices,
    squared_norms,
)

SAMPLE_ROWS_PER_CELL = 32

_REFINEMENTS = 3
_LEAF_ROWS = 256

# Number of differences that fit in the CPU cache while they are squared and summed.
_CACHED_VALUES = 1 << 15

# Probe count for an exact search, which visits every cell that could contain a neighbour.
PROBE_ALL = 1 << 30

# A query probes this many of the nearest other cells first, to tighten its radius for the rest.
INITIAL_PROBES = 3

# Cells within a task (leaves) are much smaller, so one probe covers this many of them.
_LEAVES_PER_PROBE = 4


def _rounding_margin(
    norms: np.ndarray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return an upper bound on a matrix product's rounding error, given the squared norms."""
    limits = np.finfo(dtype)
    margin = (8 * float(limits.eps) * norms + float(limits.tiny)) * (width + 8)
    return np.where(norms < float(limits.max) / 8, margin, np.inf)


class Cells:
    """A Voronoi partition, which assigns every point to its nearest centre."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self._origin = np.median(centres, axis=0)
        self._shifted = centres - self._origin
        self._norms = squared_norms(self._shifted)

    def __len__(self) -> int:
        return len(self._shifted)

    @classmethod
    def around(cls, points: np.ndarray, max_cells: int) -> "Cells":
        """Fit up to ``max_cells`` roughly balanced cells, using medians to resist outliers."""
        permutation = np.random.default_rng(0).permutation(len(points))
        sample = points[permutation[: max_cells * SAMPLE_ROWS_PER_CELL]]
        cells = cls(sample[:max_cells])
        min_rows = len(sample) / len(cells) / 8
        for _ in range(_REFINEMENTS):
            members = group_indices_by_value(cells.locate(sample)).values()
            medians = [
                np.median(sample[rows], axis=0)
                for rows in members
                if len(rows) >= min_rows
            ]
            cells = cls(np.array(medians))
        return cells

    def _scores(self, shifted: np.ndarray) -> np.ndarray:
        """Return squared distances to the centres, minus each point's own squared norm."""
        return shifted @ (-2 * self._shifted.T) + self._norms

    @np.errstate(over="ignore", invalid="ignore")
    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home cell, the one with the nearest centre."""
        home_cells = np.empty(len(points), np.int32)
        for rows in iter_row_slices(len(points), len(self)):
            home_cells[rows] = self._scores(points[rows] - self._origin).argmin(axis=1)
        return home_cells

    @np.errstate(over="ignore", invalid="ignore")
    def within_reach(
        self,
        points: np.ndarray,
        home_cells: np.ndarray,
        radius: np.ndarray,
        probes: np.ndarray,
    ) -> "Visits":
        """Return each point's nearest ``probes`` other cells that may intersect its ``radius``.

        A cell lies entirely beyond the bisecting hyperplane between its centre and the point's home
        centre. A point with an infinite radius still lacks neighbours, so it probes every cell.
        """
        parts = [Visits(*np.empty((3, 0), np.int32), np.empty(0))]
        probes = np.where(np.isfinite(radius), probes, PROBE_ALL)
        for rows in iter_row_slices(len(points), len(self)):
            shifted = points[rows] - self._origin
            home = home_cells[rows]
            limit = radius[rows, None]
            home_norms = self._norms[home, None]
            max_norm = np.sqrt(squared_norms(shifted))[:, None] + limit
            margin = _rounding_margin(
                max_norm**2 + home_norms + self._norms, points.shape[1]
            )
            centre_distances = np.sqrt(
                self._scores(self._shifted[home]) + home_norms + margin
            )
            scores = self._scores(shifted)
            score_diffs = scores - np.take_along_axis(scores, home[:, None], axis=1)
            gap = np.fmax((score_diffs - margin) / (2 * centre_distances), 0)
            in_radius = gap <= limit
            in_radius[np.arange(len(home)), home] = False
            cell_order = np.argsort(scores, axis=1)
            point, position = np.nonzero(
                np.take_along_axis(in_radius, cell_order, axis=1)
            )
            counts = in_radius.sum(axis=1)
            rank = np.arange(len(point)) - np.repeat(np.cumsum(counts) - counts, counts)
            cell = cell_order[point, position]
            visits = Visits(point + rows.start, cell, rank, gap[point, cell])
            parts.append(visits.where(rank < probes[visits.point]))
        return Visits(*map(np.concatenate, zip(*parts)))


class Visits(NamedTuple):
    """Parallel arrays of ``point``, ``cell``, its ``rank`` and ``gap`` (a distance lower bound)."""

    point: np.ndarray
    cell: np.ndarray
    rank: np.ndarray
    gap: np.ndarray

    def where(self, mask: np.ndarray) -> "Visits":
        """Return the visits selected by ``mask``."""
        return Visits(*(values[mask] for values in self))


class _Leaf(NamedTuple):
    """A cell's ``factors`` for approximate squared distances, with its first point as origin."""

    origin: np.ndarray
    factors: np.ndarray
    largest_norm: float


class PointSet:
    """Points with optional fold assignments, partitioned into cells of a few hundred."""

    def __init__(self, vectors: np.ndarray, folds: np.ndarray | None = None):
        self.vectors = vectors
        self.folds = folds
        self.members = {}
        self._leaves: dict[int, _Leaf] = {}
        if len(vectors):
            self.cells = Cells.around(vectors, math.ceil(len(vectors) / _LEAF_ROWS))
            self.members = group_indices_by_value(self.cells.locate(vectors))

    def leaf(self, cell: int) -> _Leaf:
        """Return a cell's single-precision representation, computed on first use and cached."""
        if cell not in self._leaves:
            points = self.vectors[self.members[cell]]
            origin = points[0].copy()
            shifted = points - points[0]
            norms = squared_norms(shifted)
            factors = np.ascontiguousarray(
                np.vstack([-2 * shifted.T, norms]), np.float32
            )
            self._leaves[cell] = _Leaf(origin, factors, norms.max())
        return self._leaves[cell]


class TopKNeighbours:
    """The k nearest ``points`` of each query, as parallel arrays sorted by query, then by rank.

    Ties are broken by the lower point index. Points outside the query's ``radius``, or in the
    query's own fold, are excluded.
    """

    def __init__(
        self,
        queries: np.ndarray,
        points: PointSet,
        k: int,
        radius: np.ndarray,
        folds: np.ndarray | None = None,
    ):
        self._queries = queries
        self._points = points
        self._k = k
        self._folds = folds
        self.radius = radius.copy()
        self.query = np.empty(0, int)
        self.point = np.empty(0, int)
        self.distance = np.empty(0)
        self._offers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._offered = 0

    def search(self, probes: np.ndarray) -> None:
        """Search each query's home cell, then as many other cells as ``probes`` allows."""
        if not (len(self._queries) and self._points.members):
            return
        cells = self._points.cells
        home_cells = cells.locate(self._queries)
        self._visit(np.arange(len(home_cells)), home_cells)
        visits = cells.within_reach(
            self._queries, home_cells, self.radius, probes * _LEAVES_PER_PROBE
        )
        self._visit(*visits.where(visits.rank < INITIAL_PROBES)[:2])
        remaining = visits.where(visits.rank >= INITIAL_PROBES)
        self._visit(*remaining.where(remaining.gap <= self.radius[remaining.point])[:2])

    def _visit(self, queries: np.ndarray, cells: np.ndarray) -> None:
        for cell, visits in group_indices_by_value(cells).items():
            if (members := self._points.members.get(cell)) is not None:
                for chunk in iter_row_slices(len(visits), len(members)):
                    self._offer(*self._contenders(queries[visits[chunk]], cell))
        self._trim()

    @np.errstate(over="ignore", invalid="ignore")
    def _contenders(self, rows: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, point) pairs that remain after single-precision pruning."""
        members = self._points.members[cell]
        leaf = self._points.leaf(cell)
        queries = self._queries.take(rows, axis=0)
        queries -= leaf.origin
        query_norms = squared_norms(queries)
        width = queries.shape[1]
        margin = _rounding_margin(query_norms + leaf.largest_norm, width, np.float32)
        factors = np.ones((len(rows), width + 1), np.float32)
        factors[:, :width] = queries
        approx_scores = factors @ leaf.factors
        limit = self.radius[rows] ** 2 - query_norms + margin
        pruned = approx_scores > limit.astype(np.float32)[:, None]
        if pruned.size - np.count_nonzero(pruned) > 2 * self._k * len(rows):
            if self._folds is not None:
                pruned |= self._folds[rows, None] == self._points.folds[members]
            candidate_scores = np.where(pruned, np.inf, approx_scores)
            candidate_scores.partition(self._k - 1, axis=1)
            kth_score = candidate_scores[:, self._k - 1]
            pruned |= (
                approx_scores > (kth_score + 2 * margin).astype(np.float32)[:, None]
            )
        pairs = np.flatnonzero(~pruned)
        row = pairs // len(members)
        query = rows[row]
        point = members[pairs - row * len(members)]
        if self._folds is None:
            return query, point
        cross_fold = np.flatnonzero(self._folds[query] != self._points.folds[point])
        return query[cross_fold], point[cross_fold]

    @np.errstate(over="ignore")
    def _offer(self, query: np.ndarray, point: np.ndarray) -> None:
        distance = np.empty(len(query))
        for chunk in iter_row_slices(
            len(query), self._queries.shape[1], _CACHED_VALUES
        ):
            differences = self._queries.take(query[chunk], axis=0)
            differences -= self._points.vectors.take(point[chunk], axis=0)
            distance[chunk] = np.sqrt(
                np.square(differences, out=differences).sum(axis=1)
            )
        in_radius = distance <= self.radius[query]
        self._offers.append((query[in_radius], point[in_radius], distance[in_radius]))
        self._offered += np.count_nonzero(in_radius)
        if self._offered > self._k * len(self._queries):
            self._trim()

    def _trim(self) -> None:
        if not self._offered:
            return
        current = (self.query, self.point, self.distance)
        query, point, distance = map(np.concatenate, zip(current, *self._offers))
        # One sort of packed integers is several times faster than a sort by three keys.
        unique_distances, distance_index = np.unique(distance, return_inverse=True)
        shape = (len(self._queries), len(unique_distances), len(self._points.vectors))
        packed = np.sort(np.ravel_multi_index((query, distance_index, point), shape))
        counts = np.bincount(query)
        rank = np.arange(len(packed)) - np.repeat(np.cumsum(counts) - counts, counts)
        in_top_k = rank < self._k
        self.query, distance_index, self.point = np.unravel_index(
            packed[in_top_k], shape
        )
        self.distance = unique_distances[distance_index]
        is_kth = rank[in_top_k] == self._k - 1
        self.radius[self.query[is_kth]] = self.distance[is_kth]
        self._offers, self._offered = [], 0
