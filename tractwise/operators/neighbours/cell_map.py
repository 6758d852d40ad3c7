"""Partition the feature space into Voronoi cells whose training rows each fit in one task.

The space is first split into regions, whose centres come from a bounded sample and are sent to every
task. If that yields too few cells, each region is subdivided. The second-level centres are stored in
a distributed table and matched to rows through a shuffle.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.functions.arrays import (
    as_matrix,
    as_vectors,
    pack_rows,
    group_indices_by_value,
    unpack_rows,
)
from tractwise.operators.joins import salted_cogroup
from tractwise.operators.neighbours.voronoi import SAMPLE_ROWS_PER_CELL, Cells
from tractwise.operators.splits import draw_sample, uniform_hash
from tractwise.runtime import materialize

# Limits per split: the number of partitions, and the number of sampled feature values (128 MB).
MAX_PARTS = 1 << 12
SAMPLE_VALUES = 1 << 24


class CellMap:
    """Partitions ``rows`` examples with ``width`` features into cells of about ``cell_rows``."""

    def __init__(self, train: DataFrame, rows: int, width: int, cell_rows: int):
        self._cell_rows = cell_rows
        num_cells = math.ceil(rows / cell_rows)
        max_parts = max(
            1, min(MAX_PARTS, SAMPLE_VALUES // (width * SAMPLE_ROWS_PER_CELL))
        )
        self.is_nested = num_cells > max_parts
        num_regions = (
            min(math.ceil(math.sqrt(num_cells)), max_parts)
            if self.is_nested
            else num_cells
        )

        train = train.select("name", "features")
        sample = draw_sample(train, num_regions * SAMPLE_ROWS_PER_CELL, rows).toArrow()
        self.regions = Cells.around(as_matrix(sample["features"]), num_regions)
        self._centres = self._cut_regions(train, max_parts) if self.is_nested else None

    def locate(self, examples: DataFrame) -> DataFrame:
        """Assign each example to the ``_region`` and ``_cell`` that contain it."""
        return self._choose(
            examples.select("*", self._home_region()), _assign_home_cells, "name", 1
        )

    def descend(self, visits: DataFrame) -> DataFrame:
        """Route each query batch from its ``_region`` to every ``_cell`` it must probe there."""
        return self._choose(visits, _assign_probed_cells, "_party", F.col("_size"))

    def _choose(
        self, rows: DataFrame, assign_fn: Callable, row_id: str, size: Column | int
    ) -> DataFrame:
        if not self.is_nested:
            return rows.withColumn("_cell", F.col("_region"))
        rows = materialize(rows)
        cogrouped = salted_cogroup(
            rows, self._centres, "_region", self._cell_rows, row_id, size
        )
        schema = StructType([*rows.schema, *StructType.fromDDL("_number int")])
        return (
            materialize(cogrouped.applyInArrow(assign_fn, schema))
            .withColumn("_cell", F.col("_region") * MAX_PARTS + F.col("_number"))
            .drop("_number")
        )

    def _home_region(self) -> Column:
        regions = self.regions

        @F.arrow_udf("int")
        def assign_region(vectors: pa.Array) -> pa.Array:
            return pa.array(regions.locate(as_matrix(vectors, allow_infinite=True)))

        return assign_region("features").alias("_region")

    def _cut_regions(self, train: DataFrame, max_parts: int) -> DataFrame:
        """Subdivide regions; return each cell's ``_region``, local ``_number`` and ``_centre``."""
        samples_per_cell = min(SAMPLE_ROWS_PER_CELL, self._cell_rows)

        def find_centres(sample: pa.Table) -> pa.Table:
            vectors = as_matrix(sample.sort_by("_drawn")["features"])
            centres = Cells.around(
                vectors, math.ceil(len(vectors) / samples_per_cell)
            ).centres
            cell_cols = {
                "_number": np.arange(len(centres)),
                "_centre": as_vectors(centres),
            }
            return pa.table({"_region": sample["_region"][: len(centres)], **cell_cols})

        sample_window = Window.partitionBy("_region").orderBy(uniform_hash(), "name")
        return materialize(
            train.filter(uniform_hash() < samples_per_cell / self._cell_rows)
            .select("*", self._home_region())
            .withColumn("_drawn", F.row_number().over(sample_window))
            .filter(F.col("_drawn") <= max_parts * samples_per_cell)
            .groupBy("_region")
            .applyInArrow(
                find_centres, "_region int, _number bigint, _centre array<double>"
            )
        )


def _build_cells(centres: pa.Table) -> Cells | None:
    """Build a region's cells. Return None for an unsampled region, which stays a single cell."""
    return (
        Cells(as_matrix(centres.sort_by("_number")["_centre"]))
        if centres.num_rows
        else None
    )


def _assign_home_cells(examples: pa.Table, centres: pa.Table) -> pa.Table:
    vectors = as_matrix(examples["features"], allow_infinite=True)
    cells = _build_cells(centres)
    cell_ids = cells.locate(vectors) if cells else np.zeros(len(vectors), np.int32)
    return examples.drop_columns("_salt").append_column("_number", pa.array(cell_ids))


def _assign_probed_cells(visits: pa.Table, centres: pa.Table) -> pa.Table:
    visits = visits.drop_columns("_salt")
    cells = _build_cells(centres)
    output_rows = []
    for metadata, packed_queries in zip(
        visits.drop_columns("_rows").to_pylist(), visits["_rows"]
    ):
        queries = unpack_rows([packed_queries])
        vectors = as_matrix(queries["features"], allow_infinite=True)
        rows = np.arange(len(vectors))
        cell_ids = np.zeros(len(vectors), np.int32)
        if cells:
            cell_ids = cells.locate(vectors)
            search_limits = queries["_radius"].to_numpy(), queries["_probes"].to_numpy()
            probes = cells.within_reach(vectors, cell_ids, *search_limits)
            rows = np.append(rows, probes.point)
            cell_ids = np.append(cell_ids, probes.cell)
        for cell_id, indices in group_indices_by_value(cell_ids).items():
            payload = {
                "_size": len(indices),
                "_rows": pack_rows(queries.take(rows[indices])),
            }
            output_rows.append(metadata | payload | {"_number": cell_id})
    return pa.Table.from_pylist(
        output_rows, visits.schema.append(pa.field("_number", pa.int32()))
    )
