"""Binary classification metrics for each group (model, fold, ...) of a scored table.

Class 1 is positive. A metric only uses rows whose required columns are valid: ``label`` and
``prediction`` must be 0 or 1, and the score must be finite.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.schema import require_columns
from tractwise.operators.roc import compute_auc, score_counts

# The (label, prediction) pair for each cell of the confusion matrix.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
_RATIOS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}

CONFUSION_COLUMNS = tuple(_CONFUSION_CELLS)
METRICS = tuple(_RATIOS)
REPORTED_METRICS = ("accuracy", "precision", "recall", "auc")

# Round scores before comparing them so that floating-point summation order cannot break a tie.
TIE_DECIMALS = 12


def _confusion_counts() -> list[Column]:
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in _CONFUSION_CELLS.items()
    ]


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n`` and the ``METRICS`` to confusion counts. A zero denominator gives 0."""
    metric_exprs = [
        f"coalesce(try_divide({numerator}, {denominator}), 0D) AS {name}"
        for name, (numerator, denominator) in _RATIOS.items()
    ]
    return counts.selectExpr("*", "tp + fp + fn + tn AS n", *metric_exprs)


def filter_valid_predictions(scored_df: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are both 0 or 1."""
    require_columns(scored_df, ["label", "prediction"])
    return scored_df.filter("label IN (0, 1) AND prediction IN (0, 1)")


def binary_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, confusion counts, accuracy, precision, recall and F1. Supports streaming."""
    counts = filter_valid_predictions(scored_df).groupBy(*by).agg(*_confusion_counts())
    return with_metrics(counts).select(*by, "n", *CONFUSION_COLUMNS, *METRICS)


def evaluate(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute ``binary_metrics`` plus ``n_positive``, ``n_negative`` and ``auc`` in one pass."""
    counts = score_counts(
        filter_valid_predictions(scored_df), by, score_col, _confusion_counts()
    )
    return with_metrics(compute_auc(counts, by))


def fold_scope(default: str) -> Column:
    """Build the ``scope`` column: "fold_0", "fold_1", ..., or ``default`` if ``fold`` is null."""
    return F.coalesce(F.concat(F.lit("fold_"), "fold"), F.lit(default)).alias("scope")


def with_pooled_fold(scored_df: DataFrame) -> DataFrame:
    """Emit each out-of-fold row twice: with its own fold, and with a null fold for pooling."""
    out_of_fold_df = scored_df.filter("fold IS NOT NULL")
    return out_of_fold_df.withColumn("fold", F.expr("explode(array(fold, NULL))"))


def cross_validation_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``REPORTED_METRICS`` on out-of-fold scores per ``scope``: each fold and "overall".

    Overall accuracy, precision and recall are unweighted means across folds. Overall AUC is
    computed on the pooled scores.
    """
    metrics_df = evaluate(with_pooled_fold(scored_df), [*by, "fold"])
    has_fold = F.col("fold").isNotNull()

    def fill_overall_with_mean(metric: str) -> Column:
        fold_value = F.when(has_fold, F.col(metric))
        return F.coalesce(
            fold_value, F.avg(fold_value).over(Window.partitionBy(*by))
        ).alias(metric)

    metric_cols = map(fill_overall_with_mean, ("accuracy", "precision", "recall"))
    return metrics_df.select(*by, fold_scope("overall"), "n", *metric_cols, "auc")


def best_f1_threshold(roc_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the point of each ``roc_curve`` with the best F1; ties go to the highest threshold."""
    points = with_metrics(
        roc_df.selectExpr("*", "tp_total - tp AS fn", "fp_total - fp AS tn")
    )
    candidate = F.struct(
        F.round("f1", TIE_DECIMALS), "threshold", *CONFUSION_COLUMNS, "f1"
    )
    best = points.groupBy(*by).agg(F.max(candidate).alias("best"))
    return best.select(
        *by, *(f"best.{name}" for name in ("threshold", *CONFUSION_COLUMNS, "f1"))
    )
