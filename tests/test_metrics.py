import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, pairwise_auc, get_physical_plan, rows
from tractwise.models.base import with_prediction
from tractwise.models.calibration import fit_sigmoids
from tractwise.operators import metrics, roc
from tractwise.plans.score_reports import read_scores
from tractwise.queries import evaluation


def make_score_log(spark, groups: dict, score_column: str = "probability"):
    """Build a score log DataFrame from a mapping of model name to (labels, scores)."""
    tables = [
        pa.table(
            {
                "model": [model] * len(labels),
                "label": labels,
                score_column: np.array(scores, float),
            }
        )
        for model, (labels, scores) in groups.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def test_metrics_match_hand_computed_values(spark):
    labels = [1, 1, 1, 0, 0, 0, 0, 0]
    scores = [0.9, 0.6, 0.4, 0.6, 0.6, 0.4, 0.2, 0.1]
    scored_df = with_prediction(make_score_log(spark, {"m": (labels, scores)}))
    report_df = metrics.evaluate(scored_df).select(
        *metrics.CONFUSION_COLUMNS, *metrics.METRICS, "auc"
    )
    assert_same_rows(report_df, [(2, 2, 1, 3, 5 / 8, 1 / 2, 2 / 3, 4 / 7, 23 / 30)])


def test_zero_denominators_return_zero_and_single_class_auc_is_null(spark):
    scored_df = spark.createDataFrame(
        [(0, 0, 0.1)], "label int, prediction int, probability double"
    )
    assert rows(metrics.evaluate(scored_df), "precision", "recall", "f1", "auc") == [
        (0, 0, 0, None)
    ]
    assert rows(metrics.evaluate(scored_df.limit(0)), "n", "accuracy", "auc") == [
        (0, 0, None)
    ]


def test_auc_is_exact_for_any_score_magnitude_and_spacing(spark, as_if_large):
    rng = np.random.default_rng(1)
    extremes = [0.0, -0.0, 5e-324, -5e-324, 1e-300, 1.0, -1.0, 1.7e308, -1.7e308]
    scores = {
        "extreme": rng.choice(extremes, 300),
        "adjacent": 1 + rng.integers(-60, 60, 300) * 2.0**-52,
        "at band edges": np.exp(rng.integers(-9, 9, 300) * 2.0**-29),
        "at narrow edges": np.exp(rng.integers(-9, 9, 300) * 2.0**-21),
        "at wide edges": np.exp(rng.integers(-9, 9, 300) * 2.0**-6),
        "margins": rng.normal(size=300),
    }
    groups = {
        model: (rng.integers(0, 2, 300), values) for model, values in scores.items()
    }
    auc_df = roc.roc_auc(make_score_log(spark, groups), ["model"])
    expected = [(model, pairwise_auc(*group)) for model, group in groups.items()]
    assert_same_rows(auc_df.select("model", "auc"), expected)
    assert "Join" not in get_physical_plan(auc_df)


@pytest.fixture(scope="module")
def long_log(spark):
    """Return a score log with more distinct scores than a sketch can hold.

    Covers widely spread, tightly clustered and heavily tied distributions.
    """
    stack_expr = "stack(3, 'spread', x, 'bunched', 0.5 + x * 1e-9, 'tied', if(x < 1, floor(x), x))"
    labels_df = spark.range(0, 150_000, 1, 8).selectExpr("int(id % 3 = 0) AS label")
    samples_df = labels_df.selectExpr("label", "randn(1) + label AS x")
    return samples_df.selectExpr("label", f"{stack_expr} AS (model, probability)")


@pytest.fixture(params=["long_log", "awkward_dir", "medium_dir"])
def any_log(spark, request):
    source = request.getfixturevalue(request.param)
    return read_scores(spark, source) if isinstance(source, str) else source


def test_approximate_auc_is_within_tolerance(any_log):
    exact, approx = (
        rows(auc_fn(any_log, ["model"]))
        for auc_fn in (roc.roc_auc, roc.approximate_auc)
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row[3] for row in approx] == pytest.approx(
        [row[3] for row in exact], abs=0.001
    )


def test_approximate_roc_curve_is_within_tolerance(any_log):
    exact_pdf = roc.roc_curve(any_log, ["model"]).toArrow().to_pandas().dropna()
    approx_pdf = roc.approximate_curve(any_log, ["model"]).toArrow().to_pandas()
    assert set(approx_pdf.model) == set(exact_pdf.model)
    for model, points in approx_pdf.sort_values("step").groupby("model"):
        curve = exact_pdf[exact_pdf.model == model]
        assert list(points.step) == list(range(101))
        assert points.tpr.is_monotonic_increasing and points.tpr.iloc[-1] == 1
        for fpr, tpr in zip(points.fpr, points.tpr):
            low, high = (
                curve.tpr[curve.fpr <= fpr + offset].to_numpy()
                for offset in (-0.005, 0.005)
            )
            assert low.max(initial=0) - 0.005 <= tpr <= high.max(initial=0) + 0.005


def fit_reference_sigmoid(labels, margins) -> tuple[float, float, float]:
    """Return Platt scaling (slope, intercept, loss) by nested bisection on the loss gradient."""
    labels = np.asarray(labels)
    margins = np.asarray(margins, float)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    target = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    x = (margins - margins.mean()) / margins.std()

    def find_root(increasing_fn) -> float:
        low, high = -1e4, 1e4
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if increasing_fn(middle) > 0 else (middle, high)
        return middle

    def compute_residuals(a: float, b: float) -> np.ndarray:
        return (1 + np.tanh((a * x + b) / 2)) / 2 - target

    def fit_intercept(a: float) -> float:
        return find_root(lambda b: compute_residuals(a, b).sum())

    a = find_root(lambda a: compute_residuals(a, fit_intercept(a)) @ x)
    z = a * x + fit_intercept(a)
    slope = a / margins.std()
    loss = np.mean(np.logaddexp(0, z) - target * z)
    return slope, fit_intercept(a) - slope * margins.mean(), loss


def test_fit_sigmoids_minimises_loss_on_edge_case_margins(spark, either_size):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 200)
    noisy_margins = labels + rng.normal(size=200)
    groups = {
        "noisy": (labels, noisy_margins),
        "separable": (labels, labels * 10 + rng.random(200)),
        "reversed and shifted": (labels, 1000 - noisy_margins / 100),
        "outlier": (labels, np.append(noisy_margins[:-1], 3000)),
        "two rows": ([0, 1], [0.0, 1.0]),
        "huge": (labels, noisy_margins * 1e12),
        "bunched and weak": (labels, 0.3 + rng.exponential(size=200) * 1e-6),
        "many per bin": (
            np.tile(labels, 100),
            np.tile(labels, 100) + rng.normal(size=20_000),
        ),
    }
    degenerate_groups = {
        "one class": ([1, 1], [0.0, 1.0]),
        "one margin": ([0, 1, 1], [2.0, 2.0, math.inf]),
    }
    fitted_df = fit_sigmoids(
        make_score_log(spark, groups | degenerate_groups, "margin"), ["model"]
    )
    actual = {model: fit_result for model, _, *fit_result in rows(fitted_df)}
    assert actual.keys() == groups.keys()
    for model, group in groups.items():
        assert actual[model] == pytest.approx(
            fit_reference_sigmoid(*group), rel=1e-7, abs=1e-7
        ), model


def test_fit_sigmoids_without_group_keys_fits_entire_log(spark):
    labels = [0, 1, 0, 1, 1]
    margins = [-2e9, -1e9, 0.0, 1e9, 3e9]
    scores_df = make_score_log(spark, {"m": (labels, margins)}, "margin")
    assert rows(fit_sigmoids(scores_df)) == [
        pytest.approx((5, *fit_reference_sigmoid(labels, margins)))
    ]
    assert rows(fit_sigmoids(scores_df.limit(0))) == []


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_logged_margins_are_calibrated_per_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_pdf = read_scores(spark, data_dir).toArrow().to_pandas()
    scores_pdf = scores_pdf[
        scores_pdf.fold.notna()
        & scores_pdf.label.isin([0, 1])
        & np.isfinite(scores_pdf.margin)
    ]
    expected = {
        model: pytest.approx(
            [len(group), *fit_reference_sigmoid(group.label, group.margin)], abs=1e-7
        )
        for model, group in scores_pdf.groupby("model")
        if group.label.nunique() == 2 and group.margin.nunique() > 1
    }
    actual = rows(evaluation.margin_calibration(spark, data_dir))
    assert {model: fit_result for model, *fit_result in actual} == expected
