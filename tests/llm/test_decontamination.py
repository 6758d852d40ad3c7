import random

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    load_texts_by_id,
    with_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.decontamination import drop_contaminated, find_contamination
from tractwise.llm.qgrams import PassageIndex, MatchTolerance
from tractwise.runtime import create_literal_df

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of ``text`` by full dynamic programming."""
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    current_row = np.zeros_like(offsets)
    for character in passage:
        previous_row = current_row
        current_row = current_row + 1
        current_row[1:] = np.minimum(
            current_row[1:], previous_row[:-1] + (code_points != ord(character))
        )
        current_row = np.minimum.accumulate(current_row - offsets) + offsets
    return current_row.min()


def mutate_text(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "c", "c" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [40, 1 << 17])
def test_qgram_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr("tractwise.llm.qgrams._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    tolerance = MatchTolerance(passage=40, error_rate=0.15, q=5, min_length=20)

    def generate_letters(size: int) -> str:
        return "".join(rng.choices("abé", k=size))

    items = [*map(generate_letters, (20, 33, 40, 41, 95)), "a" * 30]
    texts = [mutate_text(rng.choice(items), rng.randrange(12), rng) for _ in range(80)]
    texts = [
        generate_letters(rng.choice([0, 30])) + t[rng.randrange(4) :] for t in texts
    ]
    texts += ["", "a" * 200]
    expected, actual = {}, {}
    for item_index, item in enumerate(items):
        passages = [item[start : start + 40] for start in range(max(1, len(item) - 39))]
        for text_index, text in enumerate(texts):
            edits = min(substring_edit_distance(passage, text) for passage in passages)
            if edits <= len(passages[0]) * 15 // 100:
                expected[text_index, item_index] = edits
    for hit in sorted(PassageIndex.of(items, tolerance).search(texts), reverse=True):
        actual[hit.text, hit.item] = hit.edits
    assert actual == expected and 30 < len(expected) < 80


@pytest.mark.parametrize("edits", [0, 8])
def test_finds_passage_length_excerpt_at_every_offset(edits):
    # The benchmark item and its mutated excerpts are synthetic.
    rng = random.Random(edits)
    item = "".join(rng.choices("defghijklmnopqrstuvw", k=200))
    excerpts = [
        mutate_text(item[start : start + 80], edits, rng) for start in range(121)
    ]
    texts = [f"{'x' * 30}{excerpt}{'y' * 30}" for excerpt in excerpts]
    hits = sorted(PassageIndex.of([item], MatchTolerance()).search(texts))
    assert {hit.text for hit in hits if hit.edits <= edits} == set(range(121))
    assert edits or {(hit.start, hit.end) for hit in hits} == {(30, 110)}


def test_drops_document_matching_middle_of_benchmark_item(spark):
    item = generate_text(1)[:200]
    docs = documents(spark, [item[20:100], item[20:91]])
    cleaned_df = drop_contaminated(
        docs, create_literal_df(spark, [(0, item)], BENCHMARK_SCHEMA)
    )
    assert rows(cleaned_df, "doc_id") == [(1,)]


def test_does_not_match_across_document_boundaries():
    item = generate_text(0)[:70]
    assert (
        list(PassageIndex.of([item], MatchTolerance()).search([item[:35], item[35:]]))
        == []
    )


@pytest.mark.parametrize("block_chars", [300, 1 << 19])
def test_finds_fuzzy_and_partial_matches_in_edge_case_rows(spark, block_chars):
    short_item = "Which river runs through the old town"
    long_item = generate_text(1, 70)
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "the"),
    ]
    texts = [
        None,
        "",
        f"😀 {short_item.upper().replace(' ', '!! ')}",
        short_item.replace("river", "rivr"),
    ]
    texts += [
        f"{generate_text(2, 200_000)} {long_item[100:230]} {short_item}",
        generate_text(3),
        generate_text(3),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 2, 3, 4, 5, 5])
    )
    matches_df = find_contamination(
        docs, create_literal_df(spark, items, BENCHMARK_SCHEMA), block_chars=block_chars
    )
    actual = [row.matches for row in matches_df.orderBy("doc_id").collect()]
    assert actual[:4] == [
        [],
        [],
        [(2, len(texts[2]), 1, 0)],
        [(0, len(short_item) - 1, 1, 1)],
    ]
    assert [match.item_id for match in actual[4]] == [None, 1] and actual[5:] == [
        [],
        [],
    ]
    assert_conflicting_columns_preserved(matches_df, "matches")


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1), generate_text(2), None])
    )
    benchmark_df = create_literal_df(spark, [(0, generate_text(1))], BENCHMARK_SCHEMA)
    cleaned_df = drop_contaminated(docs, benchmark_df)
    assert cleaned_df.columns == docs.columns and rows(cleaned_df, "doc_id") == [
        (1,),
        (2,),
    ]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark_df).count() == 0


def test_flags_sample_documents_that_overlap_benchmark(spark, medium_dir):
    items = [
        item.lower() for item in load_texts_by_id(medium_dir, "benchmark").values()
    ]
    texts = {
        doc_id: text.lower() for doc_id, text in load_texts_by_id(medium_dir).items()
    }
    flags_by_id = dict(
        rows(queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
    )
    exact_match_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert (
        flags_by_id.keys() == texts.keys()
        and exact_match_ids
        and all(map(flags_by_id.get, exact_match_ids))
    )
    substrings = [
        item[start : start + 25]
        for item in items
        for start in range(0, len(item) - 25, 5)
    ]
    for doc_id in filter(flags_by_id.get, texts):
        assert any(substring in texts[doc_id] for substring in substrings)
