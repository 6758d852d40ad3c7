from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    collect_arrays,
    assert_same_rows,
    make_examples_df,
    pairwise_auc,
    rows,
)
from tractwise.functions.arrays import as_vectors
from tractwise.models import hinge
from tractwise.models.base import ConvergenceError
from tractwise.models.calibration import fit_sigmoids
from tractwise.models.kernels import KernelMap
from tractwise.models.svm import Svm, kernel_widths
from tractwise.models.tuning import sample_candidates, parameter_grid, search
from tractwise.operators.features import standardize
from tractwise.operators.reduction import reduce_batches
from tractwise.operators.splits import train_test
from tractwise.queries import classifiers as queries


def rbf_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the RBF kernel matrix, using the "scale" gamma of the training vectors ``right``."""
    return np.exp(
        -np.square(left[:, None] - right).sum(axis=2) / (right.shape[1] * right.var())
    )


def exact_margins(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, c: float
) -> np.ndarray:
    """Return test margins from a full-kernel SMO solver that updates the maximal violating pair."""
    kernel = rbf_kernel(train, train)
    signs = 2.0 * labels - 1
    lower = np.minimum(0, signs * c)
    upper = np.maximum(0, signs * c)
    dual = np.zeros(len(signs))
    gradient = signs.copy()
    while True:
        i = np.where(dual < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual > lower + 1e-12, gradient, np.inf).argmin()
        gap = gradient[i] - gradient[j]
        if gap < 1e-4:
            return rbf_kernel(test, train) @ dual + (gradient[i] + gradient[j]) / 2
        unclipped_step = gap / max(2 - 2 * kernel[i, j], 1e-12)
        step = min(unclipped_step, upper[i] - dual[i], dual[j] - lower[j])
        dual[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def make_rings(size: int, noise: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    labels = np.arange(size) % 2
    angles = rng.uniform(0, 2 * np.pi, size)
    radii = 1 + 2 * labels + rng.normal(0, noise, size)
    return np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]), labels


def test_counting_rows_far_from_landmarks_matches_dense_batch_sums(monkeypatch):
    vectors, labels = make_rings(600, noise=0.3)
    kernel_map = KernelMap("rbf", 200.0, 3, 0.0, vectors[:8])
    coordinates, near_mask = kernel_map.near_coordinates(vectors)
    assert 8 < len(coordinates) == near_mask.sum() < 400
    batch = pa.record_batch(
        {"features": as_vectors(vectors), "label": labels, "fold": 0 * labels}
    )
    weights = np.random.default_rng(0).normal(size=(2, coordinates.shape[1]))
    solver_states = [
        hinge._SolverState(hinge.Problem(kernel_map, 1.0, frozenset()), *weights)
    ]
    (sparse_sums,) = hinge._compute_batch_sums(solver_states, batch)
    dense_result = kernel_map.coordinates(vectors), np.ones(600, bool)
    monkeypatch.setattr(KernelMap, "near_coordinates", lambda *_: dense_result)
    for actual, expected in zip(
        sparse_sums, *hinge._compute_batch_sums(solver_states, batch)
    ):
        assert actual == pytest.approx(expected, rel=1e-10)


def test_training_pass_reads_packed_batches_instead_of_rows(spark):
    examples = make_examples_df(spark, *make_rings(200, noise=0.1))
    with patch(
        "tractwise.operators.reduction.reduce_batches", wraps=reduce_batches
    ) as reduce_spy:
        model = Svm().fit(examples)
    assert reduce_spy.call_count > 1 and reduce_spy.call_args.args[0].count() == 1
    assert np.array_equal(*collect_arrays(model.score(examples), "label", "prediction"))


def test_training_pass_reuses_coordinates_no_larger_than_features():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 12))
    labels = np.arange(900) % 2
    folds = np.arange(900) % 3
    batch = pa.record_batch(
        {"features": as_vectors(vectors), "label": labels, "fold": folds}
    )
    small_map, large_map = (
        KernelMap("rbf", 0.1, 3, 0.0, vectors[:size]) for size in (8, 64)
    )
    trials = [
        (small_map, 1.0, {0}),
        (large_map, 1.0, {0}),
        (small_map, 9.0, {0}),
        (small_map, 1.0, {0, 1, 2}),
    ]
    problems = [
        hinge.Problem(kernel, c, frozenset(held_out)) for kernel, c, held_out in trials
    ]
    solver_states = [
        hinge._SolverState(
            problem, *rng.normal(size=(2, problem.kernel_map.basis.shape[1] + 1))
        )
        for problem in problems
    ]
    *precomputed_blocks, raw_block = hinge._prepare_batch(problems, batch)
    sums = hinge._compute_prepared_sums(dict(enumerate(solver_states)), raw_block)
    assert list(sums) == [1]
    with patch.object(KernelMap, "near_coordinates", side_effect=AssertionError):
        for block in precomputed_blocks:
            sums |= hinge._compute_prepared_sums(dict(enumerate(solver_states)), block)
    for index, (kernel, _, held_out) in enumerate(trials):
        mask = ~np.isin(folds, list(held_out))
        dense_args = (
            kernel.coordinates(vectors[mask]),
            2.0 * labels[mask] - 1,
            np.ones(mask.sum()),
        )
        for actual, expected in zip(
            sums[index], solver_states[index].sums(*dense_args)
        ):
            assert actual == pytest.approx(expected, rel=1e-9)


def test_gamma_uses_variance_over_all_feature_values(spark):
    widths = kernel_widths(make_examples_df(spark, [[0, 2], [4, 6]]))
    assert_same_rows(widths, [("scale", 2, 2, 5.0, 0.1), ("auto", 2, 2, 5.0, 0.5)])
    constant_widths = kernel_widths(make_examples_df(spark, np.full((70, 3), 0.1)))
    assert rows(constant_widths.filter("rule = 'scale'"), "variance", "gamma") == [
        (0, 1)
    ]


@pytest.mark.parametrize("c", [0.1, 1.0, 10.0])
def test_margins_match_exact_solution_when_all_examples_are_landmarks(spark, c):
    (train, labels), (test, _) = make_rings(120, noise=0.8), make_rings(
        200, noise=0.8, seed=1
    )
    model = Svm(c=c, landmarks=120).fit(make_examples_df(spark, train, labels))
    (margins,) = collect_arrays(model.score(make_examples_df(spark, test)), "margin")
    assert np.abs(margins - exact_margins(train, labels, test, c)).mean() < 0.1


def test_grid_search_selects_rbf_kernel_for_rings(spark):
    grid = parameter_grid(Svm(), kernel=["linear", "rbf"])
    scores = search(
        grid, make_examples_df(spark, *make_rings(5000, noise=0.3)), 3
    ).mean_scores("accuracy")
    assert list(scores) == grid[::-1]
    assert scores[grid[1]] > 0.99 and scores[grid[0]] < 0.75


def test_warm_start_margins_match_cold_start(spark):
    train, test = (
        make_examples_df(spark, *make_rings(size, noise=0.8)) for size in (12_000, 200)
    )
    (cold_margins,) = collect_arrays(Svm().fit(train).score(test), "margin")
    (warm_margins,) = collect_arrays(
        Svm(warm_up_rows=1_000).fit(train).score(test), "margin"
    )
    assert 0 < np.abs(warm_margins - cold_margins).mean() < 0.02


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tractwise.models.hinge._MAX_PASSES", 2)
    with pytest.raises(ConvergenceError, match="2 passes"):
        Svm().fit(make_examples_df(spark, *make_rings(60, noise=0.8)))
    monkeypatch.setattr("tractwise.models.calibration._MAX_BINNINGS", 0)
    clustered_margins = spark.range(200).selectExpr(
        "int(id + id % 7 * 9 > 120) label", "5 + id / 1e9 margin"
    )
    with pytest.raises(ConvergenceError, match="Calibration"):
        fit_sigmoids(clustered_margins.withColumn("model", F.lit("m")), ["model"])


def test_identical_features_get_identical_margins(spark, as_if_large):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(61, 37))
    model = Svm().fit(make_examples_df(spark, vectors, vectors[:, 0] > 0))
    (margins,) = collect_arrays(
        model.score(make_examples_df(spark, np.tile(vectors, (5, 1)))), "margin"
    )
    assert np.array_equal(margins, np.tile(margins[:61], 5))


def test_held_out_fold_does_not_leak_into_training(spark):
    (vectors, labels), folds = make_rings(600, noise=0.8), np.arange(600) % 3
    perturbed_mask = (folds == 0) & (np.arange(600) >= 300)
    svm = Svm(probability=True)

    def score_unperturbed_rows(vectors, labels):
        scored = svm.cross_predict(make_examples_df(spark, vectors, labels, fold=folds))
        return scored.filter("fold = 0 AND name < 'e000300'")

    assert_same_rows(
        score_unperturbed_rows(vectors, labels),
        score_unperturbed_rows(
            vectors + 50 * perturbed_mask[:, None], labels ^ perturbed_mask
        ),
    )


def test_calibration_handles_single_positive_example(spark):
    examples = make_examples_df(spark, range(12), [0] * 11 + [1])
    (probabilities,) = collect_arrays(
        Svm(probability=True).fit(examples).score(examples), "probability"
    )
    assert ((probabilities >= 0) & (probabilities <= 1)).all()


def test_rejects_invalid_training_data_and_hyperparameters(spark):
    examples = make_examples_df(spark, range(9), [1] * 9)
    with pytest.raises(ValueError, match="both classes"):
        Svm().fit(examples)
    with pytest.raises(ValueError, match="0 or 1"):
        Svm().fit(examples.withColumn("label", F.lit(2)))
    with pytest.raises(ValueError, match="no training examples"):
        Svm().fit(examples.limit(0))
    for params in ({"kernel": "cubic"}, {"gamma": "wide"}, {"c": 0}):
        with pytest.raises(ValueError):
            Svm(**params)


def test_candidate_sampling_is_seeded_and_without_replacement():
    grid = parameter_grid(Svm(), c=range(1, 11))
    assert sample_candidates(grid, 99) == grid
    assert len(set(sample_candidates(grid, 4))) == 4
    assert (
        sample_candidates(grid, 4)
        == sample_candidates(grid, 4)
        != sample_candidates(grid, 4, seed=1)
    )


@pytest.mark.parametrize(("scaled", "least"), [(False, 0.75), (True, 0.78)])
def test_holdout_auc_is_comparable_to_exact_svm(
    spark, medium_dir, medium_examples, scaled, least
):
    query = queries.svm_scaled_classify if scaled else queries.svm_classify
    scored = query(spark, medium_dir)
    labels, margins, predictions = collect_arrays(
        scored, "label", "margin", "prediction"
    )
    train, test = train_test(
        standardize(medium_examples) if scaled else medium_examples
    )
    exact = exact_margins(
        *collect_arrays(train, "features", "label"),
        *collect_arrays(test, "features"),
        c=1,
    )
    assert pairwise_auc(labels, margins) >= max(
        least, pairwise_auc(labels, exact) - 0.02
    )
    assert np.array_equal(predictions, margins > 0)


def test_probabilities_are_monotonic_in_margin_and_beat_base_rate(spark, medium_dir):
    scored = queries.svm_probability(spark, medium_dir)
    labels, margins, probabilities = collect_arrays(
        scored, "label", "margin", "probability"
    )
    assert (np.diff(probabilities[np.argsort(margins)]) >= 0).all()
    assert np.mean((probabilities - labels) ** 2) < labels.var()


def test_random_search_ranks_six_candidates(spark, medium_dir):
    ranking = queries.svm_random_search(spark, medium_dir).orderBy("rank").collect()
    sort_keys = [
        (-round(row.mean_score, 12), row.c, row.gamma != "scale") for row in ranking
    ]
    assert len(set(sort_keys)) == 6 and sort_keys == sorted(sort_keys)
    assert ranking[0].mean_score >= 0.5
    for row in ranking:
        assert row.mean_score == pytest.approx(
            (row.fold_0 + row.fold_1 + row.fold_2) / 3
        )


def test_all_kernels_reach_minimum_auc_on_standardized_features(spark, medium_dir):
    ranking = queries.svm_kernel_search(spark, medium_dir).collect()
    assert sorted(row.rank for row in ranking) == list(range(1, 13))
    assert min(row.auc for row in ranking) > 0.8
