import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    load_texts_by_id,
    with_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.sharding import assign_shards, write_shards
from tractwise.runtime import create_literal_df


def reference_shard_assignments(
    points: list[tuple], ranges: list[float], first_shard: int, num_shards: int
) -> dict[int, int]:
    """Map the ID of each (id, size, x, y) point to its shard using a sort-based k-d tree."""
    if num_shards == 1:
        return {point[0]: first_shard for point in points}
    spreads = [max(values) - min(values) for values in zip(*points)]
    split_axis = max((2, 3), key=lambda axis: spreads[axis] / ranges[axis])
    points = sorted(points, key=lambda point: point[split_axis])
    sizes = [point[1] for point in points]
    half = num_shards // 2
    split_index = min(
        range(len(points)),
        key=lambda i: abs(sum(sizes[:i]) - sum(sizes) * half // num_shards),
    )
    left = reference_shard_assignments(points[:split_index], ranges, first_shard, half)
    return left | reference_shard_assignments(
        points[split_index:], ranges, first_shard + half, num_shards - half
    )


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_shard_assignments_match_sort_based_reference(spark):
    rng = random.Random(0)
    points = [
        (n, rng.randint(1, 900), rng.random(), rng.expovariate(1)) for n in range(300)
    ]
    df = create_literal_df(spark, points, "doc_id long, size long, x double, y double")
    target = sum(point[1] for point in points) // 5 + 1
    ranges = [max(values) - min(values) for values in zip(*points)]
    sharded = assign_shards(df, ["x", "y"], target_bytes=target)
    assert dict(rows(sharded, "doc_id", "shard")) == reference_shard_assignments(
        points, ranges, 0, 5
    )


def test_single_hot_key_is_split_evenly_across_shards(spark, tmp_path):
    skewed = spark.range(0, 90, 1, 3).selectExpr(
        "id AS doc_id", "10 AS size", "'hot' AS source"
    )
    write_shards(assign_shards(skewed, ["source"], shards=3), str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [pq.ParquetFile(f).read()["slot"].to_pylist() for f in files] == [
        list(range(30))
    ] * 3


def test_assigns_slots_to_edge_case_rows_with_conflicting_columns(spark):
    edge_cases = [
        (None, None, None, None),
        (1, -5, "a", float("nan")),
        (2, 1 << 40, "", float("inf")),
    ]
    edge_cases += [(3, 7, "a", 1.0)] * 3 + [(4, 0, "b", -1e308), (5, 9, None, 1e308)]
    df = create_literal_df(
        spark, edge_cases, "doc_id long, size long, source string, x double"
    )
    df = with_conflicting_columns(df, "SHARD", "slot")
    sharded = assign_shards(df, ["source", "x"], shards=3)
    assert_conflicting_columns_preserved(sharded)
    assignments = rows(sharded, "doc_id", "shard", "slot")
    assert [doc_id for doc_id, *_ in assignments] == [
        doc_id for doc_id, *_ in edge_cases
    ]
    assert len({shard for doc_id, shard, _ in assignments if doc_id == 3}) == 1
    assert_contiguous_slots([row[1:] for row in assignments])


def test_empty_input_has_no_shards_and_zero_shard_count_raises(spark):
    empty = create_literal_df(spark, [], "doc_id long, size long")
    assert rows(assign_shards(empty, ["size"], shards=2)) == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(empty, ["size"], shards=0)


def test_sample_corpus_splits_into_24_size_balanced_shards(spark, medium_dir):
    assignments = queries.document_shards(spark, medium_dir).collect()
    shard_bytes = Counter()
    encoded = {
        doc_id: text.encode() for doc_id, text in load_texts_by_id(medium_dir).items()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in assignments) == sorted(expected)
    assert_contiguous_slots([(row.shard, row.slot) for row in assignments])
    for row in assignments:
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(24))
    assert max(shard_bytes.values()) - min(shard_bytes.values()) <= max(
        row.size for row in assignments
    )
