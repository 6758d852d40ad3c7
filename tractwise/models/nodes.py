"""NumPy routines that each random forest task runs on its own block of binned rows.

A tree is an array of nodes with the root at index 0. A row goes to node ``left`` if its bin for
``feature`` is at most ``cut``, and to ``left + 1`` otherwise. Leaves have ``left == 0``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Votes are fixed-point class-1 fractions, so their sum does not depend on summation order.
VOTE_SCALE = 1 << 40

# Two counts are packed into one double: the total in these low bits, the class-1 count above them.
_COUNT_BITS = 26

NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "<i4"), ("left", "<i4"), ("vote", "<i8")]
)

# ``sides`` holds example counts by child and class. ``gain`` is 0 if no split reduces impurity.
SPLIT_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "<i4"), ("gain", "<f8"), ("sides", "<f8", (2, 2))]
)


def to_bins(vectors: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's ``edges`` below it."""
    bins = np.empty(vectors.shape, bin_type(edges))
    for feature, values in enumerate(vectors.T):
        bins[:, feature] = np.searchsorted(edges[feature], values)
    return bins


def bin_type(edges: Sequence[Sequence[float]]) -> np.dtype:
    """Return the smallest integer dtype that can hold every bin index."""
    return np.min_scalar_type(max(map(len, edges)))


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, which must be valid. "wrap" has the cheapest bounds check."""
    return values.take(indices, mode="wrap")


def descend(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf index for each row."""
    feature, cut, left = (
        tree[field].astype(np.intp) for field in ("feature", "cut", "left")
    )
    leaves, rows = np.zeros(len(bins), np.intp), np.arange(len(bins))
    node, offsets, flat_bins = leaves.copy(), rows * bins.shape[1], bins.ravel()
    while len(rows):
        child = _take_unchecked(left, node)
        if not child.all():
            leaves[rows] = node
            active = np.flatnonzero(child > 0)
            rows, offsets, node, child = (
                _take_unchecked(arr, active) for arr in (rows, offsets, node, child)
            )
        node = child + (
            _take_unchecked(flat_bins, offsets + _take_unchecked(feature, node))
            > _take_unchecked(cut, node)
        )
    return leaves


def route_rows_to_leaves(
    tree: np.ndarray, columns: np.ndarray, rows: np.ndarray, leaves: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(leaf, row indices)`` for each of ``leaves`` reached by any of ``rows``.

    Intended for small trees. ``columns`` holds the bins by feature. Branches that lead only to
    other leaves are skipped.
    """
    nodes, to_visit = tree.tolist(), set(leaves)
    for node, (_, _, left, _) in reversed(list(enumerate(nodes))):
        if left and (left in to_visit or left + 1 in to_visit):
            to_visit.add(node)
    stack = [(0, rows)] if to_visit else []
    while stack:
        node, rows = stack.pop()
        feature, cut, left, _ = nodes[node]
        if not len(rows):
            continue
        if not left:
            yield node, rows
            continue
        goes_right = _take_unchecked(columns[feature], rows) > cut
        children = (left, ~goes_right), (left + 1, goes_right)
        stack += [
            (child, rows.compress(mask))
            for child, mask in children
            if child in to_visit
        ]


class TreeBuilder:
    """Builds a decision tree level by level, up to ``depth`` levels.

    ``buds`` is the frontier: the leaves to split next, each with its own random feature subset.
    An impure leaf with at most ``max_subtree_rows`` examples is instead deferred as a subtree root
    and recorded in ``stems`` with its remaining depth.
    """

    def __init__(
        self,
        width: int,
        bins: int,
        depth: int,
        seed: Sequence[int],
        max_subtree_rows: int = 0,
    ):
        self._bins = bins
        self._depth = depth
        self._stem_rows = max_subtree_rows
        self._draw = np.random.default_rng(seed)
        self.nodes = np.zeros(1, NODE_DTYPE)
        self.gains = np.zeros(width)
        self.stems = {}
        self._open(np.zeros(1, np.intp))

    def _open(self, frontier: np.ndarray) -> None:
        n_features = len(self.gains)
        shuffled = self._draw.random((len(frontier), n_features)).argsort(axis=1)
        self.buds, self._tried = (
            frontier,
            shuffled[:, : math.ceil(math.sqrt(n_features))].T.copy(),
        )

    def leave_root(self) -> None:
        """Defer the root as a subtree, for when the whole training set is small enough."""
        self.stems[0] = self._depth
        self._open(self.buds[:0])

    def histograms(
        self, columns: np.ndarray, label: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Sum a block's row weights by candidate feature, class, bin and frontier node.

        Intended for small frontiers.
        """
        counts = np.zeros((len(self._tried), 2 * self._bins, len(self.buds)))
        positions = {node: pos for pos, node in enumerate(self.buds.tolist())}
        index_dtype = np.min_scalar_type(2 * self._bins)
        for node, rows in route_rows_to_leaves(
            self.nodes, columns, np.flatnonzero(weight > 0), positions
        ):
            class_offsets = (
                _take_unchecked(label, rows).astype(index_dtype) * self._bins
            )
            weights = _take_unchecked(weight, rows).astype(float)
            for slot, feature in enumerate(self._tried[:, positions[node]]):
                indices = class_offsets + _take_unchecked(columns[feature], rows)
                counts[slot, :, positions[node]] = np.bincount(
                    indices, weights, 2 * self._bins
                )
        return counts.reshape(len(self._tried), 2, self._bins, len(self.buds))

    def best_splits(self, histograms: np.ndarray) -> np.ndarray:
        """Return each frontier node's best split by Gini decrease, weighted by example count."""
        cumulative = histograms.copy()
        for cut in range(1, self._bins):
            cumulative[:, :, cut] += cumulative[:, :, cut - 1]
        left_positives = cumulative[:, 1]
        n_left = cumulative[:, 0] + cumulative[:, 1]
        positives = left_positives[0, -1]
        total = n_left[0, -1]
        gains = _scaled_split_gain(left_positives, n_left, positives, total)
        node_idx = np.arange(len(self.buds))
        splits = np.empty(len(self.buds), SPLIT_DTYPE)
        slot, cut = np.divmod(
            gains.reshape(-1, len(node_idx)).argmax(axis=0), self._bins
        )
        splits["feature"], splits["cut"] = self._tried[slot, node_idx], cut
        splits["gain"] = 2 * gains[slot, cut, node_idx] / np.maximum(total, 1)
        left = cumulative[slot, :, cut, node_idx]
        splits["sides"] = np.stack([left, cumulative[0, :, -1].T - left], axis=1)
        return splits

    def split(self, splits: np.ndarray) -> None:
        """Apply ``splits`` to the frontier and queue the children that need further splitting."""
        self.nodes["vote"][self.buds] = _votes(
            splits["sides"][:, 0] + splits["sides"][:, 1]
        )
        should_split = (splits["gain"] > 0) & (self._depth > 0)
        parents = self.buds[should_split]
        splits = splits.compress(should_split)
        self.gains += np.bincount(splits["feature"], splits["gain"], len(self.gains))
        counts = splits["sides"].reshape(-1, 2)
        child_ids = len(self.nodes) + np.arange(len(counts))
        children = np.zeros(len(counts), NODE_DTYPE)
        children["vote"] = _votes(counts)
        self.nodes["feature"][parents] = splits["feature"]
        self.nodes["cut"][parents], self.nodes["left"][parents] = (
            splits["cut"],
            child_ids[::2],
        )
        # Concatenate as raw bytes to copy nodes in bulk rather than field by field.
        self.nodes = np.concatenate([self.nodes.view("u1"), children.view("u1")]).view(
            NODE_DTYPE
        )
        self._depth -= 1
        splittable = (np.minimum(*counts.T) > 0) & (self._depth > 0)
        is_small = np.add(*counts.T) <= self._stem_rows
        self.stems |= dict.fromkeys(
            child_ids[splittable & is_small].tolist(), self._depth
        )
        self._open(child_ids[splittable & ~is_small])

    def grow(self, bins: np.ndarray, label: np.ndarray, weight: np.ndarray) -> None:
        """Build the remaining levels from all of the tree's examples and their bootstrap counts."""
        if weight.sum() >= 1 << _COUNT_BITS:
            raise ValueError(
                f"A task grows a branch from under {1 << _COUNT_BITS} examples"
            )
        flat_bins, weight = bins.ravel(), weight * (1 + label * float(1 << _COUNT_BITS))
        offsets, node_idx = np.arange(len(bins)) * bins.shape[1], np.zeros(
            len(bins), np.intp
        )
        while len(frontier := self.buds):
            hist_offsets = node_idx * self._bins
            counts = np.empty((len(self._tried), len(frontier) * self._bins))
            for slot, features in enumerate(self._tried):
                indices = _take_unchecked(features, node_idx)
                indices += offsets
                np.add(hist_offsets, _take_unchecked(flat_bins, indices), out=indices)
                counts[slot] = np.bincount(indices, weight, counts.shape[1])
            self.split(self._best_of_filled_bins(counts.ravel()))

            feature, cut, left = (
                self.nodes[f][frontier] for f in ("feature", "cut", "left")
            )
            feature = feature.astype(np.intp)
            cut = cut.astype(flat_bins.dtype)
            goes_right = _take_unchecked(
                flat_bins, offsets + _take_unchecked(feature, node_idx)
            ) > _take_unchecked(cut, node_idx)
            next_positions = np.full(len(self.nodes), -1)
            next_positions[self.buds] = np.arange(len(self.buds))
            children = np.where(left[:, None] > 0, left[:, None] + [0, 1], 0)
            node_idx = _take_unchecked(
                next_positions[children], 2 * node_idx + goes_right
            )
            if len(active := np.flatnonzero(node_idx >= 0)) < len(node_idx):
                offsets, node_idx, weight = (
                    _take_unchecked(arr, active) for arr in (offsets, node_idx, weight)
                )

    def _best_of_filled_bins(self, counts: np.ndarray) -> np.ndarray:
        """Compute ``best_splits`` from packed ``counts`` by candidate feature, node and bin.

        Most frontier nodes of a deep tree have fewer examples than bins. Splitting after an empty
        bin is no better than splitting before it, so only non-empty bins are evaluated.
        """
        nonempty = np.flatnonzero(counts > 0)
        hist_idx = nonempty // self._bins
        starts = np.append(0, np.flatnonzero(hist_idx[1:] != hist_idx[:-1]) + 1)
        packed = _take_unchecked(counts, nonempty).astype(np.int64)
        packed_totals = np.add.reduceat(packed, starts)
        packed[starts[1:]] -= packed_totals[:-1]
        (left_positives, n_left), (positives, total) = _unpack_counts(
            packed.cumsum()
        ), _unpack_counts(packed_totals)
        gains = _scaled_split_gain(
            left_positives,
            n_left,
            _take_unchecked(positives, hist_idx),
            _take_unchecked(total, hist_idx),
        )
        max_gains = np.maximum.reduceat(gains, starts)
        slot = max_gains.reshape(self._tried.shape).argmax(axis=0)
        node_idx = np.arange(len(self.buds))
        splits = np.empty(len(self.buds), SPLIT_DTYPE)
        max_indices = np.flatnonzero(gains == _take_unchecked(max_gains, hist_idx))
        best = max_indices[
            np.searchsorted(max_indices, starts[slot * len(node_idx) + node_idx])
        ]
        splits["feature"], splits["cut"] = (
            self._tried[slot, node_idx],
            nonempty[best] % self._bins,
        )
        splits["gain"] = 2 * gains[best] / total[node_idx]
        sides = (left_positives[best], n_left[best]), (
            positives[node_idx] - left_positives[best],
            total[node_idx] - n_left[best],
        )
        for side, (side_positives, side_total) in enumerate(sides):
            splits["sides"][:, side, 0] = side_total - side_positives
            splits["sides"][:, side, 1] = side_positives
        return splits


def _unpack_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (counts >> _COUNT_BITS).astype(float), (
        counts & ((1 << _COUNT_BITS) - 1)
    ).astype(float)


def _scaled_split_gain(
    left_positives: np.ndarray,
    n_left: np.ndarray,
    positives: np.ndarray,
    total: np.ndarray,
) -> np.ndarray:
    """Return the gain of sending ``n_left`` of ``total`` examples left, scaled by ``total / 2``."""
    return np.square(left_positives * total - positives * n_left) / (
        n_left * (total - n_left)
    ).clip(1, np.inf)


def _votes(counts: np.ndarray) -> np.ndarray:
    return np.rint(VOTE_SCALE * counts[:, 1] / np.maximum(np.add(*counts.T), 1))
