"""Build the merged modelling table, with one row per state, from the three source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    LABEL_ROW_ID,
    MEASURE_COLUMNS,
    OBESITY_THRESHOLD,
    PROFILE_KEYS,
    SUPPRESSION_MARKER,
)
from tractwise.functions.schema import columns_except
from tractwise.operators.census import clean_text_table, prune_columns
from tractwise.operators.columns import nans_to_nulls, rename_columns, threshold_label
from tractwise.operators.features import feature_table
from tractwise.operators.joins import join_all
from tractwise.operators.summaries import summarize
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.formats import read_source
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table


def read_tracts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the published tract-level food access table."""
    return read_source(spark, source, "food_access", ("state", *MEASURE_COLUMNS))


def read_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Read the education profile as strings: one row per state plus a column description row."""
    return read_source(spark, source, "education_profile", PROFILE_KEYS, typed=False)


def read_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Read the state-level obesity rates."""
    return read_source(spark, source, "obesity_rates", ("name", "obesity"))


@dataclass(frozen=True)
class Sources:
    """The study's three input tables."""

    tracts: DataFrame
    profile: DataFrame
    rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> "Sources":
        """Read all three tables from one directory and validate their required columns."""
        return cls(
            *run_concurrently(
                spark,
                lambda: read_tracts(spark, source),
                lambda: read_profile(spark, source),
                lambda: read_rates(spark, source),
            )
        )


def state_rollup(tracts: DataFrame) -> DataFrame:
    """Aggregate tracts by state, summing each count and computing the share with each flag set."""
    return summarize(tracts, ["state"], COUNT_COLUMNS, FLAG_COLUMNS).drop("n_rows")


def rename_state_to_name(df: DataFrame) -> DataFrame:
    """Rename ``state`` to ``name`` to match the join key of the profile and rates tables."""
    return rename_columns(df, {"state": "name"})


def drop_description_row(profile: DataFrame) -> DataFrame:
    """Drop the column description row from the profile."""
    return profile.filter(~F.col("geo_id").eqNullSafe(LABEL_ROW_ID))


def clean_profile(profile: DataFrame) -> DataFrame:
    """Keep the state rows, drop columns with missing or suppressed values, and infer types."""
    return clean_text_table(
        drop_description_row(profile), [SUPPRESSION_MARKER], keep=PROFILE_KEYS
    )


def prune_rates(rates: DataFrame) -> DataFrame:
    """Drop columns with missing values, always keeping ``name`` and ``obesity``."""
    return prune_columns(rates, keep=("name", "obesity"))


def label_rates(rates: DataFrame) -> DataFrame:
    """Add the binary label ``obese`` by thresholding the obesity rate."""
    return threshold_label(nans_to_nulls(rates), "obesity", OBESITY_THRESHOLD, "obese")


def merge_states(rollup: DataFrame, profile: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the three cleaned tables, each with one row per state, and add the label."""
    return join_all(
        [rename_state_to_name(rollup), profile, label_rates(rates)],
        "name",
        rows_per_salt=None,
    )


def merged_table(
    sources: Sources,
    output: str | None = None,
    prune: bool = True,
    read_once: bool = False,
) -> DataFrame:
    """Clean and join the sources, saving ``rollup`` and ``merged`` under ``output`` if given.

    If ``prune`` is false, rates columns with missing values are kept. Set ``read_once`` if the
    result is read only once: the rollup then skips its checkpoint and the join reuses the
    aggregation's partitioning.
    """
    rollup = state_rollup(sources.tracts)

    def prepare_rollup() -> DataFrame:
        if output:
            return save_table(rollup, f"{output}/rollup")
        return rollup if read_once else materialize(rollup)

    cleaned = run_concurrently(
        rollup.sparkSession,
        prepare_rollup,
        lambda: clean_profile(sources.profile),
        lambda: prune_rates(sources.rates) if prune else sources.rates,
    )
    merged = merge_states(*cleaned)
    return save_table(merged, f"{output}/merged") if output else merged


def prepare_merged_table(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Clean the three sources and save the state rollup and the merged modelling table."""
    return merged_table(Sources.read(spark, source), output)


def study_examples(merged: DataFrame, with_obesity: bool = False) -> DataFrame:
    """Build labelled examples, excluding the obesity rate by default to avoid target leakage."""
    return feature_table(
        merged, "name", "obese", exclude=() if with_obesity else ("obesity",)
    )


def merged_overview(merged: DataFrame) -> DataFrame:
    """Select the columns common to all merged tables and list the rest in ``other_columns``."""
    core_columns = ("name", *MEASURE_COLUMNS, "geo_id", "obesity", "obese")
    other_columns = ",".join(columns_except(merged, *core_columns))
    return merged.select(*core_columns, F.lit(other_columns).alias("other_columns"))


def rate_free_examples(
    rollup: DataFrame, profile: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build examples using only features that are also available for states without a rate."""
    return study_examples(
        merge_states(rollup, profile, rates.select("name", "obesity"))
    )


def unrated(rollup: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the rollup rows, keyed by ``name``, for states missing from the rates table."""
    return rename_state_to_name(rollup).join(rates.select("name"), "name", "left_anti")
