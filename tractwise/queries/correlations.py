"""Queries for state-level and tract-level correlations."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.columns import drop_columns
from tractwise.operators.correlation import (
    correlation_matrix,
    rank_by_magnitude,
    rank_signed,
    target_correlations,
)
from tractwise.operators.features import feature_columns
from tractwise.plans import exploration
from tractwise.plans.preparation import read_rates, read_tracts
from tractwise.queries.inputs import load_examples, load_merged
from tractwise.runtime import materialize, new_scratch_path


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the merged table's numeric columns for a heatmap."""
    return correlation_matrix(materialize(load_merged(spark, data_dir)))


def target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric column of the merged table with the obesity label."""
    return target_correlations(load_merged(spark, data_dir), "obese")


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlations with the label from most positive to most negative."""
    return rank_signed(target_corr(spark, data_dir)).select("feature", "rank", "r")


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest correlations with the label without computing the full matrix."""
    return exploration.select_top_ranked(rank_correlations(spark, data_dir)).select(
        "rank", "feature", "r"
    )


def strongest_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by absolute correlation with the label."""
    features = feature_columns(load_examples(spark, data_dir).drop("name"))
    ranked = rank_by_magnitude(
        target_correlations(features, "label", exclude=["label"])
    )
    return exploration.select_top_ranked(ranked).select("rank", "feature", "r")


def correlation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the ten highest correlations that it saved."""
    return exploration.correlation_study(spark, data_dir, new_scratch_path(spark))


def tract_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of tract measures using pairwise-complete observations."""
    return correlation_matrix(drop_columns(read_tracts(spark, data_dir), "censustract"))


def tract_target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tract measures by their correlation with the state-level label."""
    tracts = read_tracts(spark, data_dir)
    rates = read_rates(spark, data_dir)
    ranked = rank_signed(
        exploration.tract_label_moments(tracts, exploration.state_labels(rates))
    )
    return ranked.select("feature", "rank", "n", "r")
