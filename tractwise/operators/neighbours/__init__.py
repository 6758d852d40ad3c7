"""Exact and approximate k-nearest-neighbour joins.

As with an equi-join, there are two strategies. A small training set is broadcast to every task
(``broadcast``). Otherwise both sides are spatially partitioned (``shuffled``). Both strategies prune
regions that cannot contain a neighbour (``voronoi``) and avoid materializing candidate pairs.
"""

from tractwise.operators.neighbours.index import (
    NeighbourIndex,
    TooFewExamplesError,
    knn_join,
)

__all__ = ["NeighbourIndex", "TooFewExamplesError", "knn_join"]
