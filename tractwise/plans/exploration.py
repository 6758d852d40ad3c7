"""Pairwise feature correlations and correlations with the obesity label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.schema import numeric_columns, require_columns
from tractwise.operators.columns import select_columns
from tractwise.operators.correlation import (
    correlation_matrix,
    rank_signed,
    target_moments,
)
from tractwise.operators.joins import LookupTable
from tractwise.plans.preparation import label_rates, prepare_merged_table
from tractwise.runtime import run_concurrently
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

# Number of top features included in reports and charts, respectively.
REPORT_SIZE = 10
CHART_SIZE = 5


def select_top_ranked(ranked: DataFrame) -> DataFrame:
    """Select the top-ranked rows for a report, flagging those to chart with ``in_top_five``."""
    top_ranked = ranked.filter(F.col("rank") <= REPORT_SIZE)
    return top_ranked.withColumn("in_top_five", F.col("rank") <= CHART_SIZE)


def explore(merged: DataFrame, output: str, target: str = "obese") -> DataFrame:
    """Save ``correlation_matrix`` and ``top_correlations`` of a saved table; return the latter."""
    require_columns(merged, [target], "The merged table")
    matrix = correlation_matrix(merged)
    target_correlations = matrix.filter(F.col("feature_b") == target).selectExpr(
        "feature_a feature", "r"
    )
    top_features = select_top_ranked(rank_signed(target_correlations)).select(
        "rank", "feature", "r", "in_top_five"
    )
    saved, _ = run_concurrently(
        merged.sparkSession,
        lambda: save_table(top_features, f"{output}/top_correlations"),
        lambda: save_table(matrix, f"{output}/correlation_matrix"),
    )
    return saved


def correlation_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Merge the sources, then save the correlation matrix and the top ten label correlations."""
    return explore(prepare_merged_table(spark, source, output), output)


def state_labels(rates: DataFrame) -> LookupTable:
    """Build a lookup table of the ``obese`` label, keyed by ``state``."""
    return LookupTable(label_rates(rates).selectExpr("name AS state", "obese"), "state")


def tract_label_moments(tracts: DataFrame, labels: LookupTable) -> DataFrame:
    """Compute ``target_moments`` for each tract measure against the state-level label."""
    measures = select_columns(
        tracts, ["state", *numeric_columns(tracts.drop("censustract"))]
    )
    return target_moments(labels.join(measures), "obese", exclude=["obese"])
