"""KNN studies that compare a k = 5 baseline with the best of 40 grid search candidates."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.models.knn import WEIGHTS, Knn, score_all
from tractwise.models.tuning import SearchResult, parameter_grid, search
from tractwise.operators.features import feature_names, keep_features, standardize
from tractwise.operators.metrics import (
    CONFUSION_COLUMNS,
    REPORTED_METRICS,
    cross_validation_scores,
    evaluate,
)
from tractwise.operators.neighbours import NeighbourIndex
from tractwise.operators.splits import SplitExamples, holdout, sides, train_test
from tractwise.plans.preparation import (
    Sources,
    merged_table,
    prepare_merged_table,
    study_examples,
)
from tractwise.runtime import run_concurrently, create_literal_df, materialize
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

LARGEST_K = 20
FOLDS = 5
BASELINE = Knn(k=5, weights="uniform")
GRID = parameter_grid(BASELINE, k=range(1, LARGEST_K + 1), weights=WEIGHTS)


def search_grid(examples: DataFrame | SplitExamples) -> SearchResult:
    """Cross-validate all 40 candidates."""
    return search(GRID, examples, FOLDS)


def with_settings(df: DataFrame, knn: Knn) -> DataFrame:
    """Add the classifier's ``k`` and ``weights`` to every row."""
    return df.withColumns(
        {name: F.lit(value) for name, value in knn.parameters().items()}
    )


def _search_and_holdout(examples: SplitExamples) -> tuple[SearchResult, DataFrame]:
    """Run the grid search on all examples while scoring the holdout with every candidate."""

    def score_holdout() -> DataFrame:
        train, test = examples.train_test()
        return score_all(GRID, NeighbourIndex(train, LARGEST_K), test)

    spark = examples.all.sparkSession
    return tuple(run_concurrently(spark, lambda: search_grid(examples), score_holdout))


def _evaluate_candidates(scores: DataFrame, models: Mapping[str, Knn]) -> DataFrame:
    """Compute metrics for the given ``GRID`` candidates, with ``model``, ``k`` and ``weights``."""
    rows = [(GRID.index(knn), name, knn.k, knn.weights) for name, knn in models.items()]
    schema = "candidate int, model string, k int, weights string"
    candidates = F.broadcast(create_literal_df(scores.sparkSession, rows, schema))
    return evaluate(scores.join(candidates, "candidate"), candidates.columns)


def compare_by_f1(examples: SplitExamples) -> DataFrame:
    """Return holdout metrics and ``cv_f1`` for "knn_baseline" and "knn_tuned", the best by F1.

    The search includes the test examples, which inflates the tuned model's metrics.
    ``refit_tuned`` avoids this leakage.
    """
    search_result, scores = _search_and_holdout(examples)
    report = _evaluate_candidates(
        scores, {"knn_baseline": BASELINE, "knn_tuned": search_result.best("f1")}
    )
    cv_f1 = search_result.ranking("f1").selectExpr("candidate", "mean_score AS cv_f1")
    return report.join(cv_f1, "candidate").drop("candidate")


def compare_by_accuracy(examples: DataFrame) -> DataFrame:
    """Tune by accuracy and report metrics per ``stage``: baseline test, tuned CV and tuned test."""
    search_result, scores = _search_and_holdout(SplitExamples(examples))
    best_knn = search_result.best("accuracy")
    holdout_metrics = _evaluate_candidates(
        scores, {"baseline_test": BASELINE, "tuned_test": best_knn}
    )
    cv_metrics = cross_validation_scores(search_result.out_of_fold(best_knn)).filter(
        "scope = 'overall'"
    )
    cv_metrics = with_settings(cv_metrics, best_knn).withColumn(
        "model", F.lit("tuned_cv")
    )
    n_features = len(feature_names(examples))
    columns = (
        "model AS stage",
        "k",
        "weights",
        f"{n_features} AS n_features",
        "n",
        *REPORTED_METRICS,
    )
    return holdout_metrics.selectExpr(*columns).union(cv_metrics.selectExpr(*columns))


def knn_tuning_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Compare the baseline KNN classifier with the best candidate by cross-validated F1."""
    report = compare_by_f1(
        SplitExamples(study_examples(merged_table(Sources.read(spark, source))))
    )
    report = report.select(
        "model", "k", "weights", "cv_f1", *CONFUSION_COLUMNS, *REPORTED_METRICS
    )
    return save_table(report, f"{output}/knn_tuning_report")


def knn_retest_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Retune by accuracy on the saved merged table, with the obesity rate itself as a feature."""
    examples = study_examples(
        prepare_merged_table(spark, source, output), with_obesity=True
    )
    return save_table(compare_by_accuracy(examples), f"{output}/knn_retest_report")


def standalone_knn_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Run the retest study, but prune the rates after the join, when fewer values are missing."""
    merged = merged_table(Sources.read(spark, source), output, prune=False)
    report = compare_by_accuracy(study_examples(merged, with_obesity=True))
    return save_table(report, f"{output}/standalone_knn_report")


def refit_tuned(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Tune on the training set only, then save scores and metrics for the unseen holdout."""
    train, test = train_test(study_examples(merged_table(Sources.read(spark, source))))
    search_result, index = run_concurrently(
        spark, lambda: search_grid(train), lambda: NeighbourIndex(train, LARGEST_K)
    )
    best_knn, cv_f1 = next(iter(search_result.mean_scores("f1").items()))
    predictions = with_settings(score_all([best_knn], index, test), best_knn)
    columns = ("name", "label", "k", "weights", F.lit(cv_f1).alias("cv_f1"))
    scores = predictions.select(*columns, "probability", "prediction")
    saved = save_table(scores, f"{output}/refit_scores")
    save_table(evaluate(saved, ["k", "weights"]), f"{output}/refit_report")
    return saved


def leakage_comparison(merged: DataFrame) -> DataFrame:
    """Compare baseline holdout metrics with and without the rate feature, scaled and unscaled."""
    all_examples = holdout(study_examples(merged, with_obesity=True))

    def fit_variant(with_obesity: bool, scaled: bool) -> Callable[[], DataFrame]:
        features = [
            name
            for name in feature_names(all_examples)
            if with_obesity or name != "obesity"
        ]
        examples = keep_features(all_examples, features)
        train, test = sides(standardize(examples) if scaled else examples)
        variant = {
            "with_obesity": with_obesity,
            "scaled": scaled,
            "n_features": len(features),
        }
        model = BASELINE.fit(train)
        columns = {name: F.lit(value) for name, value in variant.items()}
        return lambda: materialize(model.score(test).withColumns(columns))

    # Fit sequentially because small training sets are broadcast through the driver.
    scoring_tasks = [
        fit_variant(with_obesity, scaled)
        for with_obesity in (False, True)
        for scaled in (False, True)
    ]
    scored = reduce(
        DataFrame.unionByName, run_concurrently(merged.sparkSession, *scoring_tasks)
    )
    group_columns = ["with_obesity", "scaled", "n_features"]
    return evaluate(scored, group_columns).select(
        *group_columns, *CONFUSION_COLUMNS, *REPORTED_METRICS
    )
