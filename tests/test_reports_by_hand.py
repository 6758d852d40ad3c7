"""Check the reports against NumPy and pandas implementations, independently of the reference SQL."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import collect_arrays, assert_same_rows, pairwise_auc, rows
from tests.plain_study import KNN_PARAM_GRID, REPORTED_METRICS, Study, metrics
from tractwise.functions.cells import MISSING_TOKENS
from tractwise.plans.knn_studies import refit_tuned
from tractwise.plans.preparation import study_examples
from tractwise.queries import evaluation, merging, neighbours, streams
from tractwise.queries.inputs import load_merged
from tractwise.sources.tables import read_table


def plain(spark, data_dir: str, with_obesity: bool) -> Study:
    examples_df = study_examples(load_merged(spark, data_dir), with_obesity)
    return Study(*collect_arrays(examples_df, "name", "features", "label"))


@pytest.fixture(scope="module")
def study(spark, small_dir) -> Study:
    return plain(spark, small_dir, with_obesity=False)


@pytest.fixture(scope="module")
def leaky(spark, small_dir) -> Study:
    return plain(spark, small_dir, with_obesity=True)


@pytest.fixture(scope="module")
def log(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/model_scores.parquet").query("label in (0, 1)")


def auc_or_none(records: pd.DataFrame) -> float | None:
    records = records[np.isfinite(records.probability)]
    has_both_classes = records.label.nunique() == 2
    return (
        pairwise_auc(records.label, records.probability) if has_both_classes else None
    )


@pytest.mark.parametrize("metric", ["f1", "accuracy"])
def test_grid_search_ranks_by_mean_cv_score_then_grid_order(
    spark, small_dir, study, metric
):
    mean_scores = {
        params: study.fold_mean(metric, *params) for params in KNN_PARAM_GRID
    }
    ranked = enumerate(
        sorted(KNN_PARAM_GRID, key=lambda params: -round(mean_scores[params], 12)),
        start=1,
    )
    result_df = getattr(neighbours, f"knn_grid_{metric}")(spark, small_dir)
    expected = [(rank, *params, mean_scores[params]) for rank, params in ranked]
    assert_same_rows(result_df.select("rank", "k", "weights", "mean_score"), expected)


def test_best_params_and_cv_metrics_match_reference(spark, small_dir, study):
    best_params = rows(
        neighbours.best_candidate(spark, small_dir), "objective", "k", "weights"
    )
    assert best_params == [
        (metric, *study.winner(metric)) for metric in ("accuracy", "f1")
    ]
    overall_df = neighbours.cv_scores(spark, small_dir).filter("scope = 'overall'")
    assert_same_rows(
        overall_df.select(*REPORTED_METRICS),
        [study.fold_metrics(*study.winner("accuracy"))],
    )


def test_tuning_study_matches_reference(spark, small_dir, study):
    model_params = {"knn_baseline": (5, "uniform"), "knn_tuned": study.winner("f1")}
    assert_same_rows(
        neighbours.knn_tuning_study(spark, small_dir).select(
            "model", "k", "weights", *REPORTED_METRICS
        ),
        [
            (name, *params, *study.holdout_metrics(*params))
            for name, params in model_params.items()
        ],
    )


def test_retest_study_matches_reference(spark, small_dir, leaky):
    assert_same_rows(
        neighbours.knn_retest_study(spark, small_dir).select(
            "stage", *REPORTED_METRICS
        ),
        [
            ("baseline_test", *leaky.holdout_metrics(5, "uniform")),
            ("tuned_cv", *leaky.fold_metrics(*leaky.winner("accuracy"))),
            ("tuned_test", *leaky.holdout_metrics(*leaky.winner("accuracy"))),
        ],
    )


def test_refit_tunes_without_holdout_and_saves_scores_and_report(
    spark, small_dir, study, tmp_path
):
    best_params = study.training_part().winner("f1")
    scores_df = refit_tuned(spark, small_dir, str(tmp_path))
    assert collect_arrays(scores_df, "probability")[0] == pytest.approx(
        study.holdout_scores(*best_params)
    )
    report_df = spark.read.parquet(str(tmp_path / "refit_report")).select(
        "k", "weights", *REPORTED_METRICS
    )
    assert_same_rows(report_df, [(*best_params, *study.holdout_metrics(*best_params))])


def test_leakage_comparison_matches_reference(spark, small_dir, study, leaky):
    expected = []
    for with_obesity, raw_study in ((False, study), (True, leaky)):
        non_constant = raw_study.vectors[:, np.ptp(raw_study.vectors, axis=0) > 0]
        scaled_study = Study(
            raw_study.names, non_constant / non_constant.std(axis=0), raw_study.labels
        )
        for scaled, variant in ((False, raw_study), (True, scaled_study)):
            expected.append(
                (with_obesity, scaled, *variant.holdout_metrics(5, "uniform"))
            )
    result_df = neighbours.leakage_comparison(spark, small_dir)
    assert_same_rows(
        result_df.select("with_obesity", "scaled", *REPORTED_METRICS), expected
    )


def test_pooled_and_mean_fold_aucs(spark, small_dir, log):
    expected = []
    for model, records in log.dropna(subset="fold").groupby("model"):
        aucs = [
            auc
            for _, fold in records.groupby("fold")
            if (auc := auc_or_none(fold)) is not None
        ]
        expected.append((model, auc_or_none(records), np.mean(aucs) if aucs else None))
    result_df = evaluation.cv_pooled_auc(spark, small_dir)
    assert_same_rows(result_df.select("model", "pooled_auc", "mean_fold_auc"), expected)


def test_model_report_evaluates_holdout_set(spark, small_dir, log):
    report = {
        row.model: row for row in evaluation.model_report(spark, small_dir).collect()
    }
    for model, records in log[log.fold.isna()].groupby("model"):
        valid_records = records.query("prediction in (0, 1)")
        expected = metrics(valid_records.label, valid_records.prediction) | {
            "auc": auc_or_none(records)
        }
        for metric in REPORTED_METRICS:
            assert report[model][metric] == pytest.approx(expected[metric], abs=5.1e-5)


def test_best_f1_threshold_and_approximate_roc_match_reference(spark, small_dir, log):
    best_f1 = dict(rows(evaluation.best_f1_threshold(spark, small_dir), "model", "f1"))
    approx_aucs = dict(
        rows(evaluation.roc_auc_approx(spark, small_dir), "model", "auc")
    )
    curves = evaluation.roc_curve_approx(spark, small_dir).toPandas()
    for model, records in log[np.isfinite(log.probability)].groupby("model"):
        assert approx_aucs[model] == pytest.approx(auc_or_none(records), abs=1e-3)
        if records.label.nunique() < 2:
            continue
        labels, scores = records.label.to_numpy(), records.probability.to_numpy()
        predictions = scores >= np.append(np.unique(scores), np.inf)[:, None]
        assert best_f1[model] == pytest.approx(
            max(metrics(labels, y_pred)["f1"] for y_pred in predictions)
        )
        fpr, tpr = (predictions[:, labels == label].mean(axis=1) for label in (0, 1))
        points = curves[curves.model == model]
        assert len(points) == 101
        for point in points.itertuples():
            min_tpr, max_tpr = (
                tpr[fpr <= max(0, point.fpr + tolerance)].max()
                for tolerance in (-2e-3, 2e-3)
            )
            assert min_tpr - 2e-3 <= point.tpr <= max_tpr + 2e-3


@pytest.fixture(scope="module")
def sources(small_dir) -> list[pd.DataFrame]:
    """Load the tracts, state education profiles and obesity rates, each with the join key ``name``."""
    tracts, profile, rates = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("food_access", "education_profile", "obesity_rates")
    )
    return [
        tracts.assign(name=tracts.state),
        profile[profile.geo_id != "Geography"],
        rates,
    ]


def test_standalone_study_keeps_rate_columns_with_no_nulls_after_join(
    spark, small_dir, leaky, sources
):
    rates = sources[2].set_index("name").select_dtypes("number").drop(columns="obesity")
    recovered_rates = rates.loc[leaky.names, rates.isna().any()].dropna(axis="columns")
    assert len(recovered_rates.columns) > 0
    extended_study = Study(
        leaky.names, np.hstack([leaky.vectors, recovered_rates]), leaky.labels
    )
    n_features = extended_study.vectors.shape[1]
    best_params = extended_study.winner("accuracy")
    assert_same_rows(
        neighbours.standalone_knn_study(spark, small_dir).select(
            "stage", "n_features", *REPORTED_METRICS
        ),
        [
            (
                "baseline_test",
                n_features,
                *extended_study.holdout_metrics(5, "uniform"),
            ),
            ("tuned_cv", n_features, *extended_study.fold_metrics(*best_params)),
            ("tuned_test", n_features, *extended_study.holdout_metrics(*best_params)),
        ],
    )


def test_pruning_report_counts_missing_values_before_and_after_join(
    spark, small_dir, sources
):
    matched_keys = set.intersection(*(set(table.name) for table in sources))
    expected = []
    for table in sources[1:]:
        features = table.drop(columns=["geo_id", "name", "obesity"], errors="ignore")
        for column, is_missing in (
            features.isna() | features.isin([*MISSING_TOKENS, "(X)"])
        ).items():
            missing_before = is_missing.sum()
            missing_after = is_missing[table.name.isin(matched_keys)].sum()
            status = (
                "lost" if missing_after else "recoverable" if missing_before else "kept"
            )
            expected.append((column, missing_before, missing_after, status))
    assert_same_rows(
        merging.pruning_order_report(spark, small_dir).drop("source"), expected
    )


def test_join_loss_report_lists_states_missing_from_any_source(
    spark, small_dir, sources
):
    source_keys = [set(table.name) for table in sources]
    unmatched_keys = set.union(*source_keys) - set.intersection(*source_keys)
    result_df = merging.join_loss_report(spark, small_dir).select(
        "name", "in_tracts", "in_profile"
    )
    assert_same_rows(
        result_df,
        [
            (name, name in source_keys[0], name in source_keys[1])
            for name in unmatched_keys
        ],
    )


def test_streaming_ingest_log_lists_every_workbook(spark, small_dir):
    workbooks_df = read_table(spark, small_dir, "access_workbooks")
    ingest_log_df = streams.stream_workbook_ingest(spark, small_dir)
    assert rows(ingest_log_df, "file_name", "received_at") == rows(
        workbooks_df, "file_name", "received_at"
    )
