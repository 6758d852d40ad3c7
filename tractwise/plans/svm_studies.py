"""Hyperparameter tuning and evaluation for the SVM classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.models.kernels import GAMMA_RULES, KERNELS
from tractwise.models.svm import Svm, fit_all, score_all
from tractwise.models.tuning import (
    SearchResult,
    sample_candidates,
    parameter_grid,
    search,
    with_parameters,
)
from tractwise.operators.features import standardize
from tractwise.operators.metrics import CONFUSION_COLUMNS, REPORTED_METRICS, evaluate
from tractwise.operators.roc import roc_auc
from tractwise.operators.splits import SplitExamples
from tractwise.plans.preparation import Sources, merged_table, study_examples
from tractwise.runtime import run_concurrently
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

FOLDS = 3
DRAWS = 6
PENALTIES = (0.1, 1.0, 10.0)
BASELINE = Svm(c=1.0, gamma="scale", probability=True)
GRID = parameter_grid(Svm(), c=PENALTIES, gamma=GAMMA_RULES)
KERNEL_GRID = parameter_grid(Svm(), kernel=KERNELS, c=PENALTIES)


def random_search(examples: DataFrame | SplitExamples) -> SearchResult:
    """Cross-validate sampled C and RBF gamma values. F1 needs no probability calibration."""
    return search(sample_candidates(GRID, DRAWS), examples, FOLDS)


def kernel_search(examples: DataFrame) -> DataFrame:
    """Rank four kernels with three C values each by mean F1, and add the mean per-fold ``auc``.

    Features are standardised first because polynomial and sigmoid kernels saturate on raw totals.
    """
    search_result = search(KERNEL_GRID, standardize(examples), FOLDS)
    auc_by_fold = roc_auc(search_result.scores, ["candidate", "fold"], score="margin")
    mean_auc = auc_by_fold.groupBy("candidate").agg(F.avg("auc").alias("auc"))
    return search_result.ranking("f1").join(mean_auc, "candidate")


def compare_by_f1(examples: SplitExamples) -> DataFrame:
    """Compute holdout metrics for "svm_baseline" and "svm_tuned".

    The tuned model is selected by cross-validated F1 on all examples, including the holdout set.
    """
    search_result, (train, test) = run_concurrently(
        examples.all.sparkSession, lambda: random_search(examples), examples.train_test
    )
    candidates = [BASELINE, replace(search_result.best("f1"), probability=True)]
    report = evaluate(score_all(fit_all(candidates, train), test), ["candidate"])
    model_name = F.lit(["svm_baseline", "svm_tuned"])[F.col("candidate")]
    return (
        with_parameters(report, candidates)
        .withColumn("model", model_name)
        .drop("candidate")
    )


def svm_tuning_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Compare the baseline SVM with the best model by cross-validated F1, and save the report."""
    report = compare_by_f1(
        SplitExamples(study_examples(merged_table(Sources.read(spark, source))))
    )
    columns = (
        "model",
        "c",
        "gamma",
        "n AS n_test",
        "n_positive",
        *CONFUSION_COLUMNS,
        *REPORTED_METRICS,
    )
    return save_table(report.selectExpr(*columns), f"{output}/svm_tuning_report")
