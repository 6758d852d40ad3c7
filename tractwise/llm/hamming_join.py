"""Self-join that finds all pairs of signatures within a Hamming radius.

Each signature is split into chunks. By the pigeonhole principle, two signatures within the radius
have a chunk that differs in only a few slots. Each chunk is therefore indexed once for each way of
masking that many slots (a *probe*), which guarantees that such a pair collides in at least one
*bucket* (based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Candidate pairs are never materialized as join rows. Instead, bucket members are partitioned into
*tiles* of bounded weight and compared within tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.arrays import iter_row_slices
from tractwise.llm.batches import map_groups
from tractwise.operators.joins import lookup_join
from tractwise.runtime import materialize, ship_package, get_shuffle_partitions

TILE_WEIGHT = 512

# A bucket key is a long: the probe index followed by this many bits of the masked chunk.
_CHUNK_BITS = 48

# Buckets larger than _TILES_PER_PART tiles are split into parts for the shuffle. Sampling
# _SAMPLES_PER_PART members per part is enough to detect these skewed buckets.
_TILES_PER_PART = 8
_SAMPLES_PER_PART = 32

_ENTRIES_PER_TASK = 1 << 21

_TILE_TYPE = "struct<bucket: bigint, core: bigint, low: bigint, high: bigint>"
_PARTS_SCHEMA = "bucket long, part long, members array<struct<id: long, weight: long>>"


@dataclass(frozen=True)
class MultiIndex:
    """Index layout for signatures of ``chunks`` chunks, each with ``chunk_slots`` slots of ``bits`` bits.

    Distance is the number of differing slots, and probes allow ``chunk_errors`` mismatches per
    chunk. MinHash slots differ with probability one minus the similarity, so the default radius
    (47 of 144 slots) misses only 1 in 9,000 pairs at similarity 0.8 and 1 in 30 million at
    similarity 0.85.
    """

    bits: int = 8
    chunks: int = 24
    chunk_slots: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        chunk_bits = self.bits * self.chunk_slots
        if chunk_bits > _CHUNK_BITS or not 0 < self.probes < 1 << 63 - _CHUNK_BITS:
            raise ValueError(
                "A chunk and the number of its probe must fit into one long"
            )

    @property
    def slots(self) -> int:
        """The number of slots in a signature."""
        return self.chunks * self.chunk_slots

    @property
    def probes(self) -> int:
        """The number of buckets each signature is indexed in."""
        return self.chunks * math.comb(self.chunk_slots, self.chunk_errors)

    @property
    def radius(self) -> int:
        """The largest distance at which some chunk must have at most ``chunk_errors`` mismatches."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def masks(self) -> list[int]:
        """Bitmasks of the chunk bits to retain, one per combination of masked slots."""
        slot_combinations = combinations(
            range(self.chunk_slots), self.chunk_slots - self.chunk_errors
        )
        return [
            sum((1 << self.bits) - 1 << self.bits * slot for slot in slots)
            for slots in slot_combinations
        ]

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        """Bit-pack a signature matrix from one column per slot to one column per chunk."""
        slots = signatures.reshape(-1, self.chunks, self.chunk_slots)
        return (slots << self.bits * np.arange(self.chunk_slots)).sum(axis=2)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the pairwise Hamming distance matrix for two sets of packed signatures."""
        lsb_mask = ((1 << self.bits * self.chunk_slots) - 1) // ((1 << self.bits) - 1)
        msb_mask = lsb_mask << self.bits - 1
        low_bits_mask = msb_mask - lsb_mask
        result = np.empty((len(left), len(right)), np.int32)
        for rows in iter_row_slices(len(left), right.size):
            differences = left.T[:, rows, None] ^ right.T[:, None]
            # Adding all ones to a slot's low bits carries into its top bit unless they are all zero.
            mismatch_flags = (
                (differences & low_bits_mask) + low_bits_mask | differences
            ) & msb_mask
            result[rows] = np.bitwise_count(mismatch_flags).sum(axis=0, dtype=np.int32)
        return result


class HammingJoin:
    """Similarity self-join on checkpointed ``signatures`` (``id``, ``weight``, packed ``chunks``).

    The join runs in two phases to keep the cost linear for very large clusters of similar
    signatures: ``with_leaders`` connects most of a cluster, and ``across`` compares the ids that
    are still disconnected. Both return rows of ``tile``, ``id`` and ``partners``. Each pair is
    listed under one of its ids, and the other id has a row in the same tile. The total weight of
    a tile is at most about twice ``tile_weight``.
    """

    def __init__(
        self, signatures: DataFrame, index: MultiIndex, tile_weight: int = TILE_WEIGHT
    ):
        self._signatures = signatures
        self._index = index
        self._tile_weight = tile_weight
        spark = signatures.sparkSession
        num_entries = signatures.count() * index.probes
        ship_package(spark)
        num_partitions = max(
            get_shuffle_partitions(spark), math.ceil(num_entries / _ENTRIES_PER_TASK)
        )
        # Similar signatures share many buckets, so deduplicate buckets with identical members.
        self._parts = materialize(
            self._salted_entries()
            .repartition(num_partitions, "bucket", "part")
            .mapInArrow(_find_multi_member_parts, _PARTS_SCHEMA)
            .groupBy(
                "members", "part", F.expr("if(part > 0, bucket, NULL) AS of_split")
            )
            .agg(F.min("bucket").alias("bucket"), F.count("*").alias("buckets"))
        )

    def with_leaders(self) -> DataFrame:
        """Compare each id with the most frequent leader among its buckets."""
        leader = F.array_min(
            F.transform("members.id", lambda id_: F.struct(_draw(id_), id_))
        )
        total_weight = F.aggregate(
            "members.weight", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        tile = _tile_key(
            F.col("part"), F.pmod(F.xxhash64("id", "core"), F.col("blocks"))
        )
        followers = (
            self._parts.withColumn(
                "core", leader.cast("struct<draw: double, id: long>")["id"]
            )
            .withColumn("blocks", self._blocks(total_weight))
            .select("*", F.inline("members"))
            .filter("id != core")
            .groupBy("id", "core")
            .agg(F.struct(F.sum("buckets"), F.min(tile).alias("tile")).alias("vote"))
            .groupBy("id")
            .agg(F.max("vote")["tile"].alias("tile"))
        )
        tile_members = followers.selectExpr(
            "tile", "stack(2, id, 1, tile.core, -1) AS (id, side)"
        )
        return self._compare(
            tile_members.distinct().withColumn("component", F.col("id"))
        )

    def across(self, components: DataFrame) -> DataFrame:
        """Find all pairs within the radius whose ids belong to different ``components``.

        A bucket's core is its component with the largest total weight. Non-core blocks are compared
        with each other and with the core blocks. Core blocks need no comparison with each other.
        """
        exploded = self._parts.select("bucket", F.inline("members"))
        members = lookup_join(exploded, components, "id", "left")
        members = materialize(
            members.withColumn("component", F.coalesce("component", "id"))
        )
        multi_component_buckets = materialize(
            members.groupBy("bucket", "component")
            .agg(F.sum("weight").alias("load"))
            .groupBy("bucket")
            .agg(
                F.max(F.struct("load", "component"))["component"].alias("core"),
                self._layout(F.max("load"), F.sum("load")).alias("layout"),
            )
            .filter("layout.rest > 0")
        )
        non_core_blocks = F.col("layout.rest")
        id_hash = F.xxhash64("id")
        own_block = F.col("own")
        other_block = F.col("met")
        core_block = non_core_blocks + F.pmod(id_hash, F.col("layout.core"))
        block = F.when(_in_core(), core_block).otherwise(
            F.pmod(id_hash, non_core_blocks)
        )
        paired_block = F.explode(F.sequence(F.lit(0), _tiles_per_member() - 1))
        return self._compare(
            self._pooled(
                materialize(lookup_join(members, multi_component_buckets, "bucket"))
            )
            .select("*", block.alias("own"), paired_block.alias("met"))
            .withColumn("side", F.signum(own_block - other_block).cast("int"))
            .select(
                _tile_key(
                    F.least(own_block, other_block), F.greatest(own_block, other_block)
                ),
                "id",
                "side",
                "component",
            )
        )

    def _blocks(self, total_weight: Column) -> Column:
        return F.ceil(total_weight / self._tile_weight)

    def _layout(self, core_weight: Column, total_weight: Column) -> Column:
        """Return the number of blocks needed for the ``core`` and for the ``rest``."""
        core_blocks = self._blocks(core_weight)
        non_core_blocks = self._blocks(total_weight - core_weight)
        return F.struct(core_blocks.alias("core"), non_core_blocks.alias("rest"))

    def _entries(self, signatures: DataFrame) -> DataFrame:
        masks = self._index.masks
        probe = (F.col("chunk_number") * len(masks) + F.col("mask_number")).cast("long")
        bucket = F.shiftleft(probe, _CHUNK_BITS) + F.col("chunk").bitwiseAND(
            F.col("mask")
        )
        return (
            signatures.select(
                "*", F.posexplode("chunks").alias("chunk_number", "chunk")
            )
            .select("*", F.posexplode(F.lit(masks)).alias("mask_number", "mask"))
            .select(bucket.alias("bucket"), "id", "weight")
        )

    def _salted_entries(self) -> DataFrame:
        """Return a row per id and bucket, with salt ``part``: 1-based in split buckets, otherwise 0.

        The sample contains the ids with the lowest ``_draw`` values, so it includes the leader of
        every sampled bucket. The leader of a split bucket is replicated to all of its parts.
        """
        sample_fraction = _SAMPLES_PER_PART / (_TILES_PER_PART * self._tile_weight)
        skewed_buckets = materialize(
            self._entries(self._signatures.filter(_draw(F.col("id")) < sample_fraction))
            .groupBy("bucket")
            .agg(
                F.ceil(F.count("*") / _SAMPLES_PER_PART).alias("parts"),
                F.min(F.struct(_draw(F.col("id")), "id", "weight")).alias("leader"),
            )
            .filter("parts > 1")
        )
        salt_expr = "zeroifnull(1 + pmod(xxhash64(id, bucket), parts)) AS part"
        salted = lookup_join(
            self._entries(self._signatures), skewed_buckets, "bucket", "left"
        )
        return salted.selectExpr("bucket", salt_expr, "id", "weight").union(
            skewed_buckets.selectExpr(
                "bucket", "explode(sequence(1, parts))", "leader.id", "leader.weight"
            )
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Merge buckets that share a core into bucket -1 when that reduces tile assignments.

        This helps with loosely connected clusters, whose buckets have nearly identical members.
        """
        core_weight = F.sum(F.when(_in_core(), F.col("weight")))
        pools = materialize(
            members.groupBy("core", "id", "weight", "component")
            .agg(F.sum(_tiles_per_member()).alias("seats"))
            .groupBy("core")
            .agg(
                self._layout(core_weight, F.sum("weight")).alias("pool"),
                F.count("*").alias("n"),
                F.count_if(~_in_core()).alias("n_rest"),
                F.sum("seats").alias("seats"),
            )
            .filter("n * pool.rest + n_rest * pool.core < seats")
            .select("core", "pool")
        )
        merge_exprs = {
            "bucket": "if(pool IS NULL, bucket, -1)",
            "layout": "coalesce(pool, layout)",
        }
        return (
            lookup_join(members, pools, "core", "left")
            .withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})
            .drop("pool")
            .distinct()
        )

    def _compare(self, tile_members: DataFrame) -> DataFrame:
        """Compare the members of each ``tile`` that have different ``component`` values.

        In a two-block tile, the blocks have ``side`` -1 and 1. A single-block tile uses side 0.
        """
        with_signatures = tile_members.join(
            self._signatures.select("id", "chunks"), "id"
        )
        schema = f"tile {_TILE_TYPE}, id long, partners array<long>"
        return map_groups(
            partition_by_tile(with_signatures),
            "tile",
            schema,
            partial(_find_tile_neighbours, self._index),
        )


def partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition by tile and id."""
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "id")


def _draw(id_: Column) -> Column:
    """Hash an id to a uniform value in [0, 1). The lowest value in a bucket determines its leader."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("leader"), id_), 11) / (1 << 53)


def _in_core() -> Column:
    return F.col("component") == F.col("core")


def _tiles_per_member() -> Column:
    return F.col("layout.rest") + F.when(_in_core(), 0).otherwise(F.col("layout.core"))


def _tile_key(low: Column, high: Column) -> Column:
    return F.struct("bucket", "core", low, high).cast(_TILE_TYPE).alias("tile")


def _find_multi_member_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each part for buckets with multiple entries in this partition."""
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches)
    sorted_buckets = np.sort(entries["bucket"].to_numpy())
    repeated_buckets = pc.unique(
        sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]]
    )
    collisions = entries.filter(pc.is_in(entries["bucket"], repeated_buckets))
    collisions = collisions.sort_by(
        [(name, "ascending") for name in ("bucket", "part", "id")]
    )
    bucket, part, *fields = (
        collisions[name].to_numpy() for name in ("bucket", "part", "id", "weight")
    )
    group_starts = np.flatnonzero(
        np.diff(bucket, prepend=-1) | np.diff(part, prepend=-1)
    )
    members = pa.StructArray.from_arrays(fields, ["id", "weight"])
    member_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(collisions)).astype(np.int32), members
    )
    yield pa.record_batch(
        {
            "bucket": bucket[group_starts],
            "part": part[group_starts],
            "members": member_lists,
        }
    )


def _find_tile_neighbours(index: MultiIndex, tile: Iterator[dict]) -> Iterator[tuple]:
    rows = list(tile)
    ids, component, side, chunks = (
        np.array([row[name] for row in rows])
        for name in ("id", "component", "side", "chunks")
    )
    left = np.flatnonzero(side >= 0)
    right = np.flatnonzero(side <= 0)
    is_candidate_pair = np.not_equal if side.any() else np.greater
    is_match = index.distances(chunks[left], chunks[right]) <= index.radius
    is_match &= is_candidate_pair(component[left, None], component[right])
    partners = dict.fromkeys(right[is_match.any(axis=0)], ids[:0])
    partners |= {
        left[i]: ids[right[is_match[i]]] for i in np.flatnonzero(is_match.any(axis=1))
    }
    for i, partner_ids in partners.items():
        yield rows[i]["tile"], rows[i]["id"], partner_ids
