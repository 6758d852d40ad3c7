"""Broadcast k-NN join for small training sets. Queries are never shuffled."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tractwise.operators.neighbours.block import (
    Block,
    as_points,
    neighbours_field,
    drop_excess_duplicates,
)

_QUERY_INPUT_COLUMNS = ["features", "_probes"]


class BroadcastSearch:
    """Broadcasts the training rows to every executor as a single block."""

    def __init__(self, train: DataFrame, k: int):
        points = as_points(drop_excess_duplicates(train, k))
        self._k, self._field = k, neighbours_field(points)
        self._block = points.sparkSession.sparkContext.broadcast(
            Block(points.toArrow())
        )

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the queries with ``neighbours`` in place of ``features`` and ``_probes``."""
        broadcast_block, k = self._block, self._k

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                neighbours, _ = broadcast_block.value.search(pa.table(batch), k)
                yield batch.drop_columns(_QUERY_INPUT_COLUMNS).append_column(
                    "neighbours", neighbours
                )

        schema = StructType([*queries.drop(*_QUERY_INPUT_COLUMNS).schema, self._field])
        return queries.mapInArrow(search_batches, schema)
