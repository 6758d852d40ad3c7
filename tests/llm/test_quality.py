import math
import random
import re
from collections import Counter

import pytest

from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.quality import NgramRatios, fit_ngram_ratios, score_quality
from tractwise.sources.tables import read_table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeats = len(
        {
            i + n
            for i, window in enumerate(windows)
            if counts[window] > 1
            for n in range(5)
        }
    )
    symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * repeats > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def ngrams(text: str) -> list:
    words = text.split()
    return [*words, *zip(words, words[1:])]


def test_base_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "A ", "😀#", "\x0b", "\r\n", "\xa0", "<\x1c"]
    weights = [9, 9, 3, *[1] * 6]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(60)))
        for _ in range(600)
    ]
    texts += [None, "x " * 30_000, generate_text(0, 30_000)]
    docs = with_conflicting_columns(documents(spark, texts), "KEPT", "n_words")
    scored = score_quality(docs, NgramRatios((0.0,)))
    expected = [reference_metrics(text or "") for text in texts]
    actual = rows(scored, "doc_id", *METRIC_COLUMNS, "kept")
    assert [row[1:] for row in actual] == [(*row, not row[-1]) for row in expected]
    assert_conflicting_columns_preserved(scored)


def test_ngram_ratios_match_reference(spark):
    good = "one two three four five six seven eight nine ten"
    spam = "buy now " * 3 + "a b c d"
    texts = [good, good, spam, spam, f"{good} buy now", None]
    docs = documents(spark, texts, doc_id=[0, 0, 1, None, 2, 3])
    ratios = fit_ngram_ratios(
        docs, docs.filter("doc_id = 0 OR doc_id IS NULL"), prior=2
    )

    raw_counts = Counter(gram for text in texts[:-1] for gram in ngrams(text))
    trusted_counts = Counter(ngrams(good) * 2)
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    for row in score_quality(docs, ratios).filter("text IS NOT NULL").collect():
        terms = [
            math.log((trusted_counts[g] / trusted_fraction + 2) / (raw_counts[g] + 1))
            for g in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(sum(terms) / len(terms), abs=1e-6)
        assert row.kept == (row.text != spam) and not row.base_failed


def test_max_trusted_limits_trusted_document_count(spark):
    docs = documents(spark, [f"word{number}" for number in range(20)])
    ratios = fit_ngram_ratios(docs, docs, max_trusted=5)
    assert sum(ratio > 0 for ratio in ratios.log_ratios) == 5


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs = documents(spark, [generate_text(0)])
    for corpus in (docs, docs.limit(0)):
        ratios = fit_ngram_ratios(corpus, docs.limit(0), bucket_bits=4)
        scored = score_quality(docs, ratios, min_log_ratio=0)
        assert rows(scored, "log_ratio", "kept") == [(0, True)]
    assert rows(score_quality(docs.limit(0), ratios)) == []


def test_predicts_held_out_labels_without_python_udfs(spark, medium_dir):
    docs = queries.read_documents(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    scored = score_quality(
        docs, fit_ngram_ratios(docs, labels.filter("quality = 1 AND doc_id % 4 > 0"))
    )
    assert "Python" not in get_physical_plan(
        scored
    ) and "Arrow" not in get_physical_plan(scored)
    held_out = scored.join(labels.filter("quality = 0 OR doc_id % 4 = 0"), "doc_id")
    confusion_matrix = Counter(
        rows(held_out.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_quality_report_has_one_row_per_document(spark, small_dir):
    report = queries.quality_verdicts(spark, small_dir)
    assert (
        report.columns == ["doc_id", *METRIC_COLUMNS, "kept", "log_ratio"]
        and report.count() == 200
    )
