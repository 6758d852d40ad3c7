"""Queries that evaluate classifiers from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.models.calibration import fit_sigmoids
from tractwise.operators import metrics, roc
from tractwise.plans import score_reports
from tractwise.plans.score_reports import read_scores
from tractwise.runtime import new_scratch_path

_MODEL_KEYS = ["model"]
_MODEL_SCOPE_KEYS = ["model", "scope"]


def _scoped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, data_dir).select("*", metrics.fold_scope("holdout"))


def _model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(read_scores(spark, data_dir), _MODEL_KEYS)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model and fold."""
    return metrics.binary_metrics(_scoped_scores(spark, data_dir), _MODEL_SCOPE_KEYS)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy over the full score log."""
    return _model_metrics(spark, data_dir).select("model", "n", "tp", "tn", "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision over the full score log."""
    return _model_metrics(spark, data_dir).select("model", "tp", "fp", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall over the full score log."""
    return _model_metrics(spark, data_dir).select("model", "tp", "fn", "recall")


def f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 over the full score log."""
    return _model_metrics(spark, data_dir).select("model", "tp", "fp", "fn", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and fold."""
    return roc.roc_auc(_scoped_scores(spark, data_dir), _MODEL_SCOPE_KEYS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.001 without shuffling its scores."""
    return roc.approximate_auc(read_scores(spark, data_dir), _MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct probability."""
    return roc.roc_curve(read_scores(spark, data_dir), _MODEL_KEYS).drop(
        "tp_total", "fp_total"
    )


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points for plotting."""
    return roc.approximate_curve(read_scores(spark, data_dir), _MODEL_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximises F1 for each model."""
    return metrics.best_f1_threshold(
        roc.roc_curve(read_scores(spark, data_dir), _MODEL_KEYS), _MODEL_KEYS
    )


def cv_pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's pooled out-of-fold AUC and mean per-fold AUC."""
    return score_reports.pooled_and_mean_auc(read_scores(spark, data_dir))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a report of each model's holdout metrics."""
    return score_reports.model_report(spark, data_dir, new_scratch_path(spark))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model pair on shared cases, with the standard error of the AUC difference."""
    return score_reports.paired_model_comparison(
        spark, data_dir, new_scratch_path(spark)
    )


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per model to calibrate its out-of-fold margins into probabilities."""
    return fit_sigmoids(
        read_scores(spark, data_dir).filter("fold IS NOT NULL"), _MODEL_KEYS
    )
