import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tractwise.llm import queries, queries_sql
from tractwise.llm.components import connected_components
from tractwise.llm.hamming_join import HammingJoin, MultiIndex
from tractwise.llm.minhash import ShingleHashes, shingles
from tractwise.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tractwise.runtime import create_literal_df

BIGRAM_SIMILARITY = Similarity(words=2)


def reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def mutate_words(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_hashed_set_sizes_match_distinct_shingle_counts():
    texts = [
        b"",
        b" \n",
        b"One",
        b"a\x0bA\ta a",
        "É é\xa0x".encode(),
        b"\0 \0\0 " + b"w" * 70,
    ]
    texts += [b"abcdefgh12345678 12345678abcdefgh x", generate_text(0, 500).encode()]
    for width in (1, 2, 5):
        sizes, _ = ShingleHashes.of(texts, width).sizes_and_fingerprints()
        assert sizes == [len(set(shingles(text, width))) for text in texts]


def test_signature_distances_match_binomial_distribution():
    word_lists = [[f"{pair}-{n}" for n in range(100)] for pair in range(600)]
    texts = [
        " ".join(subset).encode()
        for words in word_lists
        for subset in (words[:90], words[10:])
    ]
    signatures = ShingleHashes.of(texts, 1).signatures(144, 8)
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 0.2, rel=0.03)
    assert distances.std() == pytest.approx((144 * 0.2 * 0.8) ** 0.5, rel=0.1)


@pytest.mark.parametrize("index", [MultiIndex(2, 3, 4, 1), MultiIndex(1, 2, 8, 2)])
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, index):
    slots = np.random.default_rng(0).integers(0, 2, (50, index.slots)) << index.bits - 1
    signature_rows = [
        (n, 1, chunks.tolist()) for n, chunks in enumerate(index.pack(slots))
    ]
    df = create_literal_df(
        spark, signature_rows, "id long, weight long, chunks array<long>"
    )
    join = HammingJoin(df, index, 3)
    empty_components = create_literal_df(spark, [], "id long, component long")
    matches = join.across(empty_components).collect()
    pairs = combinations(range(50), 2)
    expected = {
        (a, b) for a, b in pairs if (slots[a] != slots[b]).sum() <= index.radius
    }
    assert {
        tuple(sorted((row.id, other))) for row in matches for other in row.partners
    } == expected


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, links_per_task):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 150) for n in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    df = create_literal_df(spark, [*edges, (400, 400)], "a long, b long").coalesce(2)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(rows(connected_components(df, links_per_task))) == expected


def test_large_sparse_group_matches_brute_force_with_small_tiles(spark, tmp_path):
    rng = random.Random(1)
    base = generate_text(0, 100)
    texts = [mutate_words(base, rng.randrange(16), rng) for _ in range(90)]
    texts += [base] * 30 + [generate_text(seed) for seed in range(1, 20)]
    texts += [
        None,
        "",
        " \n",
        "",
        "word",
        "WORD\n",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
    ]
    texts += [
        generate_text(99, 30_000),
        mutate_words(generate_text(99, 30_000), 500, rng),
    ]
    docs = documents(spark, rng.sample(texts, len(texts)))
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    groups = near_duplicate_groups(docs, BIGRAM_SIMILARITY, tile_weight=8)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS, str(tmp_path))


def test_null_and_duplicate_keys(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    docs = documents(
        spark, [text_a, text_a, text_a, text_b, text_b], doc_id=[None, 1, 5, 5, 9]
    )
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (1, 1, True),
        *[(5, 1, False)] * 2,
        (9, 1, False),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large
):
    long_text = generate_text(1, 200)
    texts = [
        long_text + " more",
        long_text,
        generate_text(2),
        generate_text(2),
        None,
        None,
        long_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[1, 2, 3, 3, 4, 5, None])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]
    assert_conflicting_columns_preserved(deduplicated)


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    groups = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
