"""Common input tables for queries, rebuilt from the sources on every call."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.preparation import (
    Sources,
    merge_states,
    merged_table,
    state_rollup,
    drop_description_row,
    study_examples,
)


def load_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged modelling table with all columns retained after cleaning."""
    return merged_table(Sources.read(spark, data_dir))


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and unscaled features for each state in the merged table."""
    return study_examples(merged_table(Sources.read(spark, data_dir), read_once=True))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each example's ``name`` and ``label``, which avoids column profiling."""
    sources = Sources.read(spark, data_dir)
    state_names = drop_description_row(sources.profile).select("name")
    merged = merge_states(state_rollup(sources.tracts), state_names, sources.rates)
    return merged.selectExpr("name", "obese AS label")
