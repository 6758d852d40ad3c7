"""Model-agnostic evaluation reports built from logged classifier scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.metrics import REPORTED_METRICS, evaluate, with_pooled_fold
from tractwise.operators.paired import compare_models
from tractwise.operators.roc import roc_auc
from tractwise.sources.locations import Source
from tractwise.sources.tables import read_table, save_table

REPORT_DECIMALS = 4


def read_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read the score log. ``fold`` is set for out-of-fold scores and null for holdout scores."""
    return read_table(spark, source, "model_scores", ("model", "fold", "label"))


def model_report(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Save each model's holdout accuracy, precision, recall and AUC, rounded to four decimals."""
    metrics = evaluate(read_scores(spark, source).filter("fold IS NULL"), ["model"])
    rounded = [
        F.round(metric, REPORT_DECIMALS).alias(metric) for metric in REPORTED_METRICS
    ]
    return save_table(
        metrics.select("model", "n", *rounded), f"{output}/holdout_report"
    )


def paired_model_comparison(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Compare each pair of logged models on the cases both scored, and save the report."""
    return save_table(
        compare_models(read_scores(spark, source)), f"{output}/paired_report"
    )


def pooled_and_mean_auc(scores: DataFrame) -> DataFrame:
    """Compute each model's pooled out-of-fold AUC and mean per-fold AUC."""
    aggregates = (
        "max(n_positive + n_negative) FILTER (WHERE fold IS NULL) AS n",
        "max(auc) FILTER (WHERE fold IS NULL) AS pooled_auc",
        "int(count(auc) FILTER (WHERE fold IS NOT NULL)) AS n_folds",
        "avg(auc) FILTER (WHERE fold IS NOT NULL) AS mean_fold_auc",
    )
    auc_by_fold = roc_auc(with_pooled_fold(scores), ["model", "fold"])
    return auc_by_fold.groupBy("model").agg(*map(F.expr, aggregates))
