"""ROC curves and AUC, computed exactly or approximated from quantile sketches.

Only rows with a ``label`` of 0 or 1 and a finite score are used. No group is sorted in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.cells import is_finite
from tractwise.functions.schema import columns_except, quoted, require_columns
from tractwise.operators.ranking import running_totals

# Log-scale score buckets, numbered in score order. A fine bucket spans a millionth of its scores'
# magnitude and holds at most 2^33 distinct doubles. A coarse bucket contains 2^15 fine ones, and
# all doubles fit into 2^17 coarse buckets, of which probabilities occupy a few hundred.
_FINE_BUCKET_SQL = (
    "if(score = 0, 0L, bigint(sign(score)) * ceil((ln(abs(score)) + 746) * 1048576))"
)
_COARSE_BUCKET_SQL = "shiftright(score, 15)"

# A sketch's rank error is at most 1 / _SKETCH_ACCURACY + 1 / (2 * _SKETCH_POINTS) of a class's
# rows. The error of an AUC from two sketches is at most twice that: under 0.0007.
_SKETCH_ACCURACY = 10_000
_SKETCH_POINTS = 2_048


def filter_valid_scores(scored: DataFrame, score: str) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score, cast to a double column ``score``."""
    require_columns(scored, ["label", score])
    valid_df = scored.filter(f"label IN (0, 1) AND {is_finite(quoted(score))}")
    return valid_df.withColumn("score", F.col(quoted(score)).cast("double"))


def _class_counts(weight: str = "1L") -> list[Column]:
    return [
        F.expr(f"sum(if(label = 1, {weight}, 0)) AS n_positive"),
        F.expr(f"sum(if(label = 0, {weight}, 0)) AS n_negative"),
    ]


def score_counts(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``extra_aggs`` per group and distinct score."""
    return (
        filter_valid_scores(scored, score)
        .groupBy(*by, "score")
        .agg(*_class_counts(), *extra_aggs)
    )


def compute_auc(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``score_counts`` per group and compute its ``auc``, which is null if a class is absent.

    The AUC is the fraction of positive-negative pairs that are concordant (``wins``), meaning the
    positive scores higher. Adjacent scores are rolled up into progressively coarser buckets, each
    of which adds the concordant pairs across its sub-buckets to those within them.
    """
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in columns_except(counts, *by, "score")
    ]
    buckets = counts.selectExpr("*", "0.5D * n_positive * n_negative AS wins")
    for bucket_sql in (_FINE_BUCKET_SQL, _COARSE_BUCKET_SQL, None):
        keys = [*by, "band"] if bucket_sql else by
        score_window = Window.partitionBy(*keys).orderBy("score")
        preceding_window = score_window.rowsBetween(Window.unboundedPreceding, -1)
        buckets = (
            (buckets.withColumn("band", F.expr(bucket_sql)) if bucket_sql else buckets)
            .withColumn("below", F.sum("n_negative").over(preceding_window))
            .groupBy(*keys)
            .agg(
                *totals, F.expr("sum(wins + n_positive * coalesce(below, 0D)) AS wins")
            )
            .withColumnRenamed("band", "score")
        )
    auc_sql = "try_divide(wins, double(n_positive) * n_negative) AS auc"
    return buckets.selectExpr("* EXCEPT (wins)", auc_sql)


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ``auc`` per group. Ties count as half."""
    return compute_auc(score_counts(scored, by, score), by)


def roc_curve(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Return one ROC point per group and distinct score (``threshold``).

    ``tp`` and ``fp`` count the rows scored at or above the threshold, out of ``tp_total`` and
    ``fp_total``. The rates ``tpr`` and ``fpr`` are null if their class is absent.
    """
    measures = {"tp": F.col("n_positive"), "fp": F.col("n_negative")}
    cumulative = running_totals(
        score_counts(scored, by, score), [F.desc("score")], measures, by
    )
    return cumulative.selectExpr(
        *map(quoted, by),
        "score AS threshold",
        *("tp", "fp", "tp_total", "fp_total"),
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
    )


def _sketched_curve(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Build a ROC curve from evenly spaced quantiles of each class, at most 4,096 points per group.

    Only mergeable sketches are shuffled, regardless of the number of distinct scores.
    """
    percentiles = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    sketches = (
        filter_valid_scores(scored, score)
        .groupBy(*by, "label")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(score, array({percentiles}), {_SKETCH_ACCURACY}) AS quantiles"
            ),
        )
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(F.desc("score"))

    def cumulative_rate(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(running_window), F.sum(count_col).over(group_window)
        )

    return (
        sketches.select(*by, "label", "n", F.explode("quantiles").alias("score"))
        .groupBy(*by, "score")
        .agg(*_class_counts(weight="n"))
        .withColumns(
            {"tpr": cumulative_rate("n_positive"), "fpr": cumulative_rate("n_negative")}
        )
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.001, with exact class counts."""
    concordant_sql = "sum(n_positive * (1 - fpr))"
    ties_sql = "try_divide(sum(0.5D * n_positive * n_negative), sum(n_negative))"
    return (
        _sketched_curve(scored, by, score)
        .groupBy(*by)
        .agg(
            F.expr(f"sum(n_positive) DIV {_SKETCH_POINTS} AS n_positive"),
            F.expr(f"sum(n_negative) DIV {_SKETCH_POINTS} AS n_negative"),
            F.expr(
                f"try_divide({concordant_sql} + {ties_sql}, sum(n_positive)) AS auc"
            ),
        )
    )


def approximate_curve(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "probability",
    steps: int = 100,
) -> DataFrame:
    """Return the maximum ``tpr`` at each ``fpr = step / steps``, for groups with both classes."""
    points = _sketched_curve(scored, by, score).dropna(subset=["tpr", "fpr"])
    tpr_by_step = points.groupBy(
        *by, F.ceil(F.col("fpr") * steps).cast("int").alias("step")
    ).agg(F.max("tpr").alias("tpr"))
    grid = tpr_by_step.filter(F.col("step") == steps).select(
        *by, F.expr(f"explode(sequence(0, {steps})) AS step"), F.lit(0.0).alias("tpr")
    )
    running_max_tpr = F.max(F.max("tpr")).over(Window.partitionBy(*by).orderBy("step"))
    return (
        tpr_by_step.unionByName(grid)
        .groupBy(*by, "step")
        .agg((F.col("step") / steps).alias("fpr"), running_max_tpr.alias("tpr"))
    )
