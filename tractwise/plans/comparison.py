"""Jobs that compare the KNN, SVM and random forest classifiers."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.models.base import Classifier
from tractwise.operators.features import feature_names
from tractwise.operators.metrics import (
    CONFUSION_COLUMNS,
    REPORTED_METRICS,
    cross_validation_scores,
)
from tractwise.operators.splits import SplitExamples, make_key_unique
from tractwise.plans import deliveries, forest_studies, knn_studies, svm_studies
from tractwise.plans.exploration import explore
from tractwise.plans.preparation import prepare_merged_table, study_examples
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

BASELINES = {
    "knn": knn_studies.BASELINE,
    "svm": svm_studies.BASELINE,
    "forest": forest_studies.FOREST,
}


def _format_parameters(parameters: Iterable[str]) -> Column:
    return F.concat_ws(
        ", ", *(F.concat(F.lit(f"{name}="), name) for name in parameters)
    )


def full_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Merge the sources, rank correlations, then train, tune and compare five classifiers."""
    merged = prepare_merged_table(spark, source, output)
    return save_table(
        _analyse(merged, study_examples(merged), output), f"{output}/model_report"
    )


def study_from_files(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Run the full study on raw workbooks and CSV files, keeping duplicates as separate examples.

    Wherever examples are ordered by name, ties are broken by their lineage columns.
    """
    merged_with_lineage, merged = deliveries.merge_source_files(spark, source, output)
    examples = study_examples(
        make_key_unique(merged_with_lineage, deliveries.LINEAGE_COLUMNS)
    )
    report = _analyse(merged, examples, output).selectExpr(
        "model",
        "settings",
        f"{len(feature_names(examples))} AS n_features",
        "* EXCEPT (model, settings)",
    )
    return save_table(report, f"{output}/model_report")


def _analyse(merged: DataFrame, all_examples: DataFrame, output: str) -> DataFrame:
    """Save correlations and feature importances, and return metrics for the five classifiers."""
    examples = SplitExamples(all_examples)
    knn_metrics, svm_metrics, (forest_metrics, _), _, n_examples = run_concurrently(
        merged.sparkSession,
        lambda: materialize(knn_studies.compare_by_f1(examples)),
        lambda: svm_studies.compare_by_f1(examples),
        lambda: forest_studies.evaluate_forest(examples, output),
        lambda: explore(merged, output),
        all_examples.count,
    )
    forest_settings = F.lit(forest_studies.FOREST.describe())
    reports = (
        knn_metrics.withColumn(
            "settings", _format_parameters(knn_studies.BASELINE.parameters())
        ),
        svm_metrics.withColumn(
            "settings", _format_parameters(svm_studies.BASELINE.parameters())
        ),
        forest_metrics.withColumns(
            {"model": F.lit("forest"), "settings": forest_settings}
        ),
    )
    count_exprs = (f"{n_examples}L - n AS n_train", "n AS n_test", "n_positive")
    aligned_reports = [
        df.selectExpr(
            "model", "settings", *count_exprs, *CONFUSION_COLUMNS, *REPORTED_METRICS
        )
        for df in reports
    ]
    return reduce(DataFrame.union, aligned_reports)


def compare_on_folds(examples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate each baseline on the same folds and return its mean metrics and pooled AUC."""
    examples_with_folds = SplitExamples(examples).in_folds(n_folds)

    def score_out_of_fold(name: str, classifier: Classifier) -> DataFrame:
        scored = classifier.cross_predict(examples_with_folds)
        return scored.selectExpr(
            f"'{name}' AS model", "fold", "label", "probability", "prediction"
        )

    tasks = [
        partial(score_out_of_fold, name, classifier)
        for name, classifier in BASELINES.items()
    ]
    scored = reduce(DataFrame.union, run_concurrently(examples.sparkSession, *tasks))
    return (
        cross_validation_scores(scored, ["model"])
        .filter("scope = 'overall'")
        .drop("scope")
    )
