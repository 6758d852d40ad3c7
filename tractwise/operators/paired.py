"""Paired statistical comparison of classifiers on the cases that both scored.

The standard error of an AUC difference follows DeLong, DeLong and Clarke-Pearson (1988). It needs
each case's *placement value*: the fraction of the opposite class that it is correctly ranked
against. Scores are split into buckets. A window ranks each case within its bucket, and running
totals over the buckets supply the offset, which avoids a cross join of positives and negatives.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tractwise.functions.schema import literal_array, require_columns
from tractwise.operators.joins import LookupTable
from tractwise.operators.metrics import filter_valid_predictions
from tractwise.operators.ranking import running_totals
from tractwise.operators.roc import score_counts, filter_valid_scores
from tractwise.runtime import materialize, get_shuffle_partitions

_PAIR_KEYS = ("model_a", "model_b")
_RANKING_KEYS = (*_PAIR_KEYS, "side")

# Bucket edges are sampled, as in range partitioning. They do not affect the result.
_EDGES_PER_PARTITION = 4
_SAMPLED_SCORES_PER_EDGE = 32


def compare_models(scores: DataFrame) -> DataFrame:
    """Return one row per pair of models in a score log that share a case with the same label.

    Only a model's latest valid entry per case is used. Of the ``n`` shared cases, ``only_a`` and
    ``only_b`` count those that only that model predicts correctly. ``auc_a`` and ``auc_b`` are null
    if a class is absent. ``se``, the standard error of their difference, is null unless each class
    has at least two cases.
    """
    shared = _with_score_buckets(materialize(_pair_shared_cases(scores)))
    bucket_totals = LookupTable(materialize(_compute_bucket_totals(shared)), "at")
    for side in "ab":
        shared = materialize(_rank_within_bands(shared, side))
    for side in "ab":
        shared = _with_placement(shared, bucket_totals, side)

    variances = (
        f"try_divide(var_samp(placement_a - placement_b) FILTER (WHERE label = {label}),"
        f" count_if(label = {label}))"
        for label in (0, 1)
    )
    aggregates = (
        "count(*) AS n",
        "count_if(right_a AND NOT right_b) AS only_a",
        "count_if(right_b AND NOT right_a) AS only_b",
        *(
            f"avg(placement_{side}) FILTER (WHERE label = 1) AS auc_{side}"
            for side in "ab"
        ),
        f"sqrt({' + '.join(variances)}) AS se",
    )
    return shared.groupBy(*_PAIR_KEYS).agg(*map(F.expr, aggregates))


def _pair_shared_cases(scores: DataFrame) -> DataFrame:
    """Deduplicate by model and case, then self-join to get one row per case and model pair."""
    require_columns(scores, ["score_id", "model", "case_id"], "The score log")
    entry = F.struct(
        "label", "score", (F.col("label") == F.col("prediction")).alias("right")
    )
    latest = materialize(
        filter_valid_scores(filter_valid_predictions(scores), "probability")
        .groupBy("model", "case_id")
        .agg(F.max_by(entry, "score_id").alias("entry"))
        .select("model", "case_id", "entry.*")
    )
    scores_a, scores_b = (
        latest.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("model", "score", "right")}
        )
        for side in "ab"
    )
    return (
        scores_a.join(scores_b, ["case_id", "label"])
        .filter("model_a < model_b")
        .drop("case_id")
    )


def _with_score_buckets(shared: DataFrame) -> DataFrame:
    """Add the bucket IDs ``band_a`` and ``band_b``, which increase with the scores.

    Each edge gets its own even-numbered bucket. Frequent scores become edges, so the odd-numbered
    buckets between the edges stay small.
    """
    splits = [-math.inf, *_compute_bucket_edges(shared), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="score", outputCol="edge")
    for side in "ab":
        # Adding zero normalises -0.0 to 0.0, as Bucketizer treats them as distinct.
        bucketed = bucketizer.transform(
            shared.withColumn("score", F.col(f"score_{side}") + 0.0)
        )
        bucket_sql = f"2 * int(edge) + int(score > {literal_array(splits)}[int(edge)]) AS band_{side}"
        shared = bucketed.selectExpr(*shared.columns, bucket_sql)
    return shared


def _compute_bucket_edges(shared: DataFrame) -> list[float]:
    """Return one or more ascending edges that split the scores into similarly sized buckets."""
    sample_size = (
        _SAMPLED_SCORES_PER_EDGE
        * _EDGES_PER_PARTITION
        * get_shuffle_partitions(shared.sparkSession)
    )
    sample = shared.sample(
        fraction=sample_size / max(sample_size, 2 * shared.count()), seed=0
    )
    pairs = sample.select("score_a", "score_b").collect()
    scores = sorted(score + 0.0 for pair in pairs for score in pair)
    return sorted(set(scores[::_SAMPLED_SCORES_PER_EDGE])) or [0.0]


def _compute_bucket_totals(shared: DataFrame) -> DataFrame:
    """Return bucket, cumulative and total class counts, keyed by pair, side and bucket (``at``)."""
    by_side = shared.selectExpr(
        *_PAIR_KEYS, "label", "stack(2, 'a', band_a, 'b', band_b) (side, band)"
    )
    measures = {"positives": F.col("n_positive"), "negatives": F.col("n_negative")}
    cumulative = running_totals(
        score_counts(by_side, _RANKING_KEYS, "band"), ["score"], measures, _RANKING_KEYS
    )
    join_key = F.struct(*_RANKING_KEYS, F.col("score").cast("int").alias("band"))
    return cumulative.withColumn("at", join_key).drop(*_RANKING_KEYS, "score")


def _rank_within_bands(shared: DataFrame, side: str) -> DataFrame:
    """Replace a side's score with ``lower_<side>``, the case's rank within its bucket.

    The rank counts lower-scored cases of the opposite class, with ties counting as half. All cases
    in an edge bucket are tied, so they get null and skip the shuffle.
    """
    running_window = Window.partitionBy(*_PAIR_KEYS, f"band_{side}").orderBy(
        f"score_{side}"
    )
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)

    def count_opposite_class(window: WindowSpec) -> Column:
        cases = F.count("*").over(window)
        positives = F.sum("label").over(window)
        return F.when(F.col("label") == 1, cases - positives).otherwise(positives)

    on_edge = F.col(f"band_{side}") % 2 == 0
    lower_count = (
        count_opposite_class(running_window) - count_opposite_class(ties_window) / 2
    )
    ranked = shared.filter(~on_edge).withColumn(f"lower_{side}", lower_count)
    combined = ranked.unionByName(shared.filter(on_edge), allowMissingColumns=True)
    return combined.drop(f"score_{side}")


def _with_placement(
    ranked: DataFrame, bucket_totals: LookupTable, side: str
) -> DataFrame:
    """Add ``placement_<side>`` from each case's rank within its bucket and the bucket totals."""

    def fraction_below_sql(count_col: str, cumulative_col: str) -> str:
        lower_count = (
            f"{cumulative_col} - {count_col} + coalesce(lower_{side}, {count_col} / 2)"
        )
        return f"try_divide({lower_count}, {cumulative_col}_total)"

    negatives_below = fraction_below_sql("n_negative", "negatives")
    positives_below = fraction_below_sql("n_positive", "positives")
    join_key = F.struct(
        *_PAIR_KEYS, F.lit(side).alias("side"), F.col(f"band_{side}").alias("band")
    )
    placement_sql = (
        f"if(label = 1, {negatives_below}, 1 - {positives_below}) AS placement_{side}"
    )
    return bucket_totals.join(ranked.withColumn("at", join_key)).selectExpr(
        *ranked.columns, placement_sql
    )
