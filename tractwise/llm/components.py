"""Connected components for arbitrarily large graphs.

The graph is contracted by merging each node into its lowest-hash neighbour until the remaining
edge count is small enough for union-find in a single task (based on Lacki et al., "Connected
Components at Scale via Local Contractions", 2018). Each round shrinks the graph by a constant
factor. Partial aggregation and salted joins handle skew, so nodes may have any degree.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import LookupTable, lookup_join
from tractwise.runtime import materialize, ship_package

EDGES_PER_TASK = 500_000


class DisjointSets:
    """Union-find structure that uses the smallest member of each set as its root."""

    def __init__(self) -> None:
        self.parents: dict = {}

    def find(self, node: Hashable) -> Hashable:
        """Return the root of the set containing ``node``."""
        parents = self.parents
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def unite(self, node_a: Hashable, node_b: Hashable) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.find(node_a), self.find(node_b)))
        self.parents[low] = self.parents[high] = low


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``id`` with its ``component``, the smallest id reachable from it.

    Only ids with an edge (``a``, ``b``) to a different id are returned. The result is checkpointed
    and does not depend on ``seed``.
    """
    edges = materialize(edges.filter("a != b"))
    if edges.count() <= edges_per_task:
        ship_package(edges.sparkSession)
        return materialize(
            edges.repartition(1).mapInArrow(
                _find_local_components, "id long, component long"
            )
        )

    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, near)")
    min_neighbour = F.min(F.struct(F.xxhash64("near", F.lit(seed)), "near"))["near"]
    hubs = materialize(neighbours.groupBy("id").agg(min_neighbour.alias("hub")))

    hub_lookup = LookupTable(hubs, "id")
    partly_contracted = hub_lookup.join(edges.selectExpr("a AS id", "b")).selectExpr(
        "hub AS a", "b AS id"
    )
    contracted = hub_lookup.join(partly_contracted).selectExpr(
        "least(a, hub) AS a", "greatest(a, hub) AS b"
    )
    hub_components = connected_components(
        contracted.distinct(), edges_per_task, seed + 1
    )

    labelled = lookup_join(
        hubs, hub_components.withColumnRenamed("id", "hub"), "hub", "left"
    )
    labelled = materialize(
        labelled.select("id", F.coalesce("component", "hub").alias("label"))
    )
    component_ids = materialize(
        labelled.groupBy("label").agg(F.min("id").alias("component"))
    )
    return materialize(
        lookup_join(labelled, component_ids, "label").select("id", "component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sets = DisjointSets()
    for batch in batches:
        for node_a, node_b in zip(
            batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist()
        ):
            sets.unite(node_a, node_b)
    if nodes := list(sets.parents):
        yield pa.record_batch({"id": nodes, "component": list(map(sets.find, nodes))})
