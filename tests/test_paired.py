import itertools
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, rows
from tractwise.operators import paired
from tractwise.operators.joins import LookupTable

SCORE_LOG_SCHEMA = "score_id long, model string, case_id long, label int, prediction int, probability double"


def make_score_log(spark, labels: np.ndarray, scores: dict[str, np.ndarray]):
    """Build a score log in which every model scores every case and predicts class 1."""
    case_ids = np.arange(len(labels))
    shared_columns = {
        "score_id": case_ids,
        "case_id": case_ids,
        "label": labels,
        "prediction": np.ones_like(case_ids),
    }
    tables = [
        pa.table(
            {
                "model": [model] * len(case_ids),
                "probability": probabilities,
                **shared_columns,
            }
        )
        for model, probabilities in scores.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def reference_auc_comparison(
    labels: np.ndarray, scores_a: np.ndarray, scores_b: np.ndarray
) -> tuple[float, ...]:
    """Compute both AUCs and the DeLong standard error of their difference by brute force."""
    concordance = [
        (s[labels == 1, None] > s[labels == 0])
        + 0.5 * (s[labels == 1, None] == s[labels == 0])
        for s in (scores_a, scores_b)
    ]
    placement_diffs = (
        (concordance[0] - concordance[1]).mean(axis=axis) for axis in (0, 1)
    )
    variance = sum(d.var(ddof=1) / len(d) for d in placement_diffs)
    return (
        float(concordance[0].mean()),
        float(concordance[1].mean()),
        float(np.sqrt(variance)),
    )


def test_placement_values_are_exact_for_any_score_magnitude_and_spacing(
    spark, either_size
):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 500)
    scores = {
        "adjacent": 1 + rng.integers(-60, 60, 500) * 2.0**-52,
        "constant": np.full(500, 0.4),
        "extreme": rng.choice(
            [0.0, -0.0, 5e-324, -5e-324, 1.0, 1.7e308, -1.7e308], 500
        ),
        "partly tied": np.where(rng.random(500) < 0.3, 0.5, rng.random(500).round(2)),
        "spread": rng.normal(size=500) + labels,
    }
    expected = [
        (a, b, 500, 0, 0, *reference_auc_comparison(labels, scores[a], scores[b]))
        for a, b in itertools.combinations(scores, 2)
    ]
    assert_same_rows(
        paired.compare_models(make_score_log(spark, labels, scores)), expected
    )


def test_duplicate_and_incomplete_records_are_excluded(spark):
    records = [
        *[(1, "a", 1, 1, 1, 0.9)] * 2,
        (2, "a", 2, 0, 1, 0.95),
        (3, "a", 2, 0, 0, 0.2),
        (4, "a", 2, 0, 0, None),
        (5, "b", 1, 1, 0, 0.3),
        (6, "b", 2, 0, 0, 0.3),
        (7, "b", 1, None, 1, 0.8),
        (8, "b", 2, 0, 1, float("nan")),
        (9, None, 1, 1, 1, 0.7),
        (10, "a", None, 1, 1, 0.7),
        (11, "b", None, 1, 1, 0.7),
        (12, "c", 1, 0, 0, 0.1),
        (13, "d", 2, 0, 1, 0.6),
    ]
    log_df = spark.createDataFrame(records, SCORE_LOG_SCHEMA)
    assert rows(paired.compare_models(log_df)) == [
        ("a", "b", 2, 1, 0, 1.0, 0.5, None),
        ("a", "d", 1, 1, 0, None, None, None),
        ("b", "d", 1, 1, 0, None, None, None),
    ]
    assert rows(paired.compare_models(log_df.limit(0))) == []


@pytest.fixture(scope="module")
def long_log(spark):
    """Build a large score log where model a has distinct scores and about half of model b's are 0.5."""
    rng = np.random.default_rng(2)
    skewed_scores = 0.5 + rng.random(20_000) * 1e-9 * rng.integers(0, 2, 20_000)
    return make_score_log(
        spark, rng.integers(0, 2, 20_000), {"a": rng.random(20_000), "b": skewed_scores}
    )


def test_lookup_table_stays_small_with_high_cardinality_scores(long_log):
    with patch.object(paired, "LookupTable", wraps=LookupTable) as lookup_spy:
        paired.compare_models(long_log)
    assert lookup_spy.call_args.args[0].count() < 200


def test_frequent_and_clustered_scores_do_not_skew_window_partitions(long_log):
    with patch.object(
        paired, "_rank_within_bands", wraps=paired._rank_within_bands
    ) as rank_spy:
        paired.compare_models(long_log)
    window_input_df = rank_spy.call_args.args[0].filter("band_b % 2 = 1")
    band_sizes = [size for _, size in rows(window_input_df.groupBy("band_b").count())]
    assert sum(band_sizes) < 11_000 and max(band_sizes) < 3_000
