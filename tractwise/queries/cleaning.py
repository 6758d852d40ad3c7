"""Queries that clean, validate or apply revisions to a single table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import PROFILE_KEYS, SUPPRESSION_MARKER
from tractwise.operators import columns, ranking
from tractwise.plans import corrections, preparation, quality
from tractwise.plans.preparation import read_profile, read_rates, read_tracts
from tractwise.runtime import run_concurrently, new_scratch_path
from tractwise.sources.tables import read_table, save_table


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the profile's complete columns with inferred types and return the result unpivoted."""
    cleaned = preparation.clean_profile(read_profile(spark, data_dir))
    return columns.unpivot_cells(
        save_table(cleaned, new_scratch_path(spark)), PROFILE_KEYS
    )


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save tracts and rates without columns that have missing values, and report on each column."""

    def prune_table(table_name: str) -> DataFrame:
        report = quality.save_pruned(
            read_table(spark, data_dir, table_name), new_scratch_path(spark)
        )
        return report.select(F.lit(table_name).alias("source"), "*").drop("n_marked")

    tasks = [
        partial(prune_table, table_name)
        for table_name in ("food_access", "obesity_rates")
    ]
    tracts_report, rates_report = run_concurrently(spark, *tasks)
    return tracts_report.union(rates_report)


def drop_sentinel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the profile without columns that have suppressed values, and report on each column."""
    profile = read_profile(spark, data_dir)
    path = new_scratch_path(spark)
    report = quality.save_pruned(
        profile, path, gaps=False, markers=[SUPPRESSION_MARKER]
    )
    return report.drop("n_missing")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the tracts' ``county`` column, which the state-level study does not need."""
    return columns.nans_to_nulls(
        columns.drop_columns(read_tracts(spark, data_dir), "county")
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric tract columns for statistics and modelling."""
    return columns.select_numeric(drop_columns(spark, data_dir))


def drop_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the profile keys by ``geo_id``, drop the first row and reindex the rest."""
    keys = read_profile(spark, data_dir).select(*PROFILE_KEYS)
    return ranking.drop_rows_at(keys, order=["geo_id"], positions=[0])


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's obesity rate and binary ``obese`` label."""
    return preparation.label_rates(
        read_rates(spark, data_dir).select("name", "obesity")
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each tract's state as its index in the sorted state names."""
    tracts = read_tracts(spark, data_dir).select("censustract", "state")
    return ranking.label_encode(tracts, "state", "state_code")


def validate_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracts and revisions that fail each validation rule for the rollup."""
    return quality.validate_tracts(spark, data_dir, new_scratch_path(spark))


def upsert_tract_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all revisions into the tract table and return the saved result."""
    return corrections.upsert_tract_revisions(spark, data_dir, new_scratch_path(spark))
