"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a shingle set fingerprint and a b-bit MinHash signature per document in one pass.
2. Link documents with identical sets to the one with the smallest key, and keep only that
   representative for the remaining steps.
3. Find candidate pairs with similar signatures using a multi-index Hamming join.
4. Verify the candidates against the full sets, skipping pairs already connected within the task.
5. Compute the connected components of all edges to get the duplicate groups.

Steps 3 to 5 run twice: first with one likely match per document, then with all candidate pairs
that are still in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tractwise.functions.arrays import as_vectors
from tractwise.llm.batches import add_batch_columns, map_groups, to_utf8_bytes
from tractwise.llm.columns import (
    ROW_STRUCT_COLUMN,
    get_column,
    nest_columns,
    text_or_empty,
    unnest_columns,
)
from tractwise.llm.components import DisjointSets, connected_components
from tractwise.llm.hamming_join import (
    TILE_WEIGHT,
    HammingJoin,
    MultiIndex,
    partition_by_tile,
)
from tractwise.llm.minhash import ShingleHashes, shingles
from tractwise.operators.joins import LookupTable, lookup_join
from tractwise.runtime import materialize, get_shuffle_partitions

# Shingles per unit of tile weight. Weighting documents by size bounds memory use per task.
_SHINGLES_PER_WEIGHT = 1024


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: the shingle size in ``words`` and the Jaccard ``threshold``.

    A threshold below the default needs an ``index`` with a larger radius, such as one with shorter
    chunks.
    """

    words: int = 5
    threshold: float = 0.8
    index: MultiIndex = MultiIndex()


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the connected component, and the document with that key
    is kept. The threshold is inclusive. Words are split on ASCII whitespace with A-Z lowercased; a
    text shorter than the shingle size has one shingle. Null texts and texts with no words never
    match. Rows that share a key are treated as one document, which can match on any of their texts.
    A row with a null key never matches, has a null component and is kept.
    """
    texts = docs.select(
        get_column(docs, key).cast("long").alias("id"),
        text_or_empty(docs, text).cast("binary").alias("text"),
    )
    if not isinstance(docs.schema[key].dataType, IntegralType):
        raise ValueError(f"The key {key} must be an integer")
    signatures = materialize(_compute_signatures(texts, similarity))
    eligible = signatures.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = materialize(
        eligible.groupBy("fingerprint", "n_shingles", "chunks")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("weight", F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT))
        .repartition(get_shuffle_partitions(docs.sparkSession), "id")
    )
    duplicate_fingerprints = representatives.filter("copies > 1").select(
        "fingerprint", F.col("id").alias("b")
    )
    exact_edges = lookup_join(
        eligible.selectExpr("fingerprint", "id AS a"),
        duplicate_fingerprints,
        "fingerprint",
    )

    hamming_join = HammingJoin(representatives, similarity.index, tile_weight)
    verified_edges = _verify_candidates(hamming_join.with_leaders(), texts, similarity)
    components = connected_components(
        exact_edges.select("a", "b").union(verified_edges)
    )
    verified_edges = _verify_candidates(
        hamming_join.across(components), texts, similarity
    )
    components = connected_components(components.toDF("a", "b").union(verified_edges))

    component = F.coalesce("component", "id")
    return lookup_join(
        signatures.select("id", "n_shingles"), components, "id", "left"
    ).select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with their columns unchanged.

    Rows that share a kept key are deduplicated to the one whose text sorts last.
    """
    duplicate_keys = materialize(
        near_duplicate_groups(docs, similarity, key, text)
        .toDF("id", "n_shingles", "component_id", "kept")
        .groupBy("id", "kept")
        .count()
        .filter("id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    rows = nest_columns(docs, id=get_column(docs, key).cast("long"))
    result = lookup_join(rows, duplicate_keys.select("id"), "id", "left_anti").select(
        ROW_STRUCT_COLUMN
    )
    keys_to_deduplicate = duplicate_keys.filter("kept").select("id")
    if keys_to_deduplicate.count():
        last_row = F.max_by(
            ROW_STRUCT_COLUMN, F.struct(F.col(ROW_STRUCT_COLUMN)[text])
        ).alias(ROW_STRUCT_COLUMN)
        deduplicated = (
            LookupTable(keys_to_deduplicate, "id")
            .matching(rows)
            .groupBy("id")
            .agg(last_row)
        )
        result = result.union(deduplicated.select(ROW_STRUCT_COLUMN))
    return unnest_columns(result)


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    index = similarity.index

    def hash_batch(batch: pa.Array) -> tuple:
        hashes = ShingleHashes.of(to_utf8_bytes(batch), similarity.words)
        chunks = index.pack(hashes.signatures(index.slots, index.bits))
        return *hashes.sizes_and_fingerprints(), as_vectors(chunks)

    schema = "n_shingles long, fingerprint binary, chunks array<long>"
    return add_batch_columns(texts, "text", schema, hash_batch, keep=["id"])


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges that connect all candidates meeting the Jaccard threshold.

    Each text is sent to a tile only once.
    """
    candidates = materialize(candidates)
    candidate_texts = (
        lookup_join(
            texts, materialize(candidates.select("id").distinct()), "id", "left_semi"
        )
        .groupBy("id")
        .agg(F.collect_set("text").alias("texts"))
    )
    rows = partition_by_tile(candidates.join(candidate_texts, "id"))
    return map_groups(
        rows,
        "tile",
        "a long, b long",
        lambda tile: _find_spanning_edges(list(tile), similarity),
    )


def _find_spanning_edges(
    tile: list[dict], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the tile's similar pairs, so edges never outnumber documents."""
    shingle_ids: dict[tuple, int] = {}
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()

    def encode_shingles(text: bytes) -> set[int]:
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text, similarity.words)
        }

    def is_similar(left: set[int], right: set[int]) -> bool:
        overlap = len(left & right)
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    shingle_sets = {row["id"]: list(map(encode_shingles, row["texts"])) for row in tile}
    components = DisjointSets()
    for src, dst in (
        (row["id"], candidate_id)
        for row in tile
        for candidate_id in row["partners"].tolist()
    ):
        if components.find(src) != components.find(dst) and any(
            is_similar(*pair) for pair in product(shingle_sets[src], shingle_sets[dst])
        ):
            components.unite(src, dst)
            yield src, dst
