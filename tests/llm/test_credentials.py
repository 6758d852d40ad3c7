"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    load_texts_by_id,
    with_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.credentials import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
BASE_DETECTORS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_report(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_base_spans_match_reference_regex_search(spark, medium_dir, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_key", "ſecret", "=", ": ", "'", "😀", "\n"]
    fragments += ["AKIA", "0123456789ab", "A7" * 8]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "token=token: abcdefg", "secret=secret", "passwd=k9x2mq " * 20_000]
    texts += load_texts_by_id(medium_dir).values()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_spans(spark, str(tmp_path))
    assert "Python" not in get_physical_plan(
        report_df
    ) and "Arrow" not in get_physical_plan(report_df)
    assert [row[1:5] for row in rows(report_df)] == list(map(plain_report, texts))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f"😀 Token = '{'0a1b2c' * 4}'",
        "password: short",
        f"api_key:AKIA{'A7' * 8}",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:35,hex:11:35", "", "assign:0:28,access:8:28"]
    report_rows = rows(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert [row[1:] for row in report_rows] == [
        (serialized, hashlib.sha256(serialized.encode()).hexdigest())
        for serialized in expected_spans
    ]


def test_owner_count_distinguishes_example_from_live_credentials(spark, either_size):
    vendor_token = "ghp_Zx81Qw72Er63Ty54Ui45Op"
    records = [
        *(
            (n, owner, f"password=tut0rial-K3y {vendor_token}1")
            for n, owner in enumerate("abc")
        ),
        *[(3, "a", f"{vendor_token}2")] * 2,
        (4, "a", f"https://me:h0rse-St4ple@host {vendor_token}2"),
        (5, "a", "token: 7uP-x9Lq"),
        (6, None, "token: 7uP-x9Lq"),
        (7, "b", "secret = CHANGE_ME_1"),
        (None, None, None),
    ]
    ids, owners, texts = zip(*records)
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, source=owners), "findings"
    )
    scanned_df = scan_secrets(docs)
    actual = [
        [
            (row.text[f.start : f.end], f.verdict, f.repositories, f.owners)
            for f in row.findings
        ]
        for row in sorted(scanned_df.collect(), key=lambda row: ids.index(row.doc_id))
    ]
    assert actual == [
        *[[("tut0rial-K3y", "example", 3, 3)]] * 3,
        *[[(f"{vendor_token}2", "live", 2, 1)]] * 2,
        [("h0rse-St4ple", "live", 1, 1), (f"{vendor_token}2", "live", 2, 1)],
        *[[("7uP-x9Lq", "shared", 2, 2)]] * 2,
        [("CHANGE_ME_1", "placeholder", 1, 1)],
        [],
    ]
    assert_conflicting_columns_preserved(scanned_df)


def test_empty_input_returns_no_findings(spark):
    assert rows(scan_secrets(documents(spark, []))) == []
