"""Ingest raw files from regional offices and build the merged table.

Each loader saves a typed table and a quarantine table of rejected input with rejection reasons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import (
    LABEL_ROW_ID,
    PROFILE_HEADER,
    PROFILE_KEYS,
    RATE_TYPES,
    SUPPRESSION_MARKER,
    WORKBOOK_TYPES,
)
from tractwise.operators import census
from tractwise.operators.columns import select_columns
from tractwise.operators.joins import inner_join, lookup_join
from tractwise.plans.preparation import (
    rename_state_to_name,
    label_rates,
    prune_rates,
    state_rollup,
    drop_description_row,
)
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources import csv_files, workbooks
from tractwise.sources.csv_files import ORIGIN
from tractwise.sources.files import read_delivery
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

# Columns that identify the source profile and rate records of each merged row.
LINEAGE_COLUMNS = ("profile_origin", "rate_origin")


def _save_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, output: str, table_name: str
) -> DataFrame:
    saved, _ = run_concurrently(
        valid_df.sparkSession,
        lambda: save_table(valid_df, f"{output}/{table_name}"),
        lambda: save_table(rejected_df, f"{output}/quarantine/{table_name}"),
    )
    return saved


def load_workbooks(files: DataFrame, output: str) -> DataFrame:
    """Load all readable workbooks into the ``tracts`` table."""
    valid_df, unreadable_df = workbooks.decode_workbooks(files, WORKBOOK_TYPES)
    return _save_with_quarantine(valid_df, unreadable_df, output, "tracts")


def load_profile_files(files: DataFrame, output: str) -> DataFrame:
    """Load state records into ``profile``, inferring each column's type from all of its values."""
    return _load_profile(files, output)[0]


def _load_profile(
    files: DataFrame, output: str, as_text: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Save the profile and return it with the columns that have missing or suppressed values.

    Type inference and the completeness check share one set of column statistics.
    """
    records = materialize(csv_files.split_records(files, PROFILE_HEADER))
    states = drop_description_row(csv_files.accepted_records(records, PROFILE_HEADER))
    column_stats = census.text_census(
        states.drop(*ORIGIN, *as_text), [SUPPRESSION_MARKER]
    )
    column_info = column_stats.select(
        "column_name", census.narrowest_type(), census.is_complete()
    ).collect()
    types = {name: data_type for name, data_type, _ in column_info} | dict.fromkeys(
        as_text, "string"
    )
    valid_df = census.cast_columns(states, types)
    rejected_df = csv_files.rejected_records(records)
    incomplete_columns = [
        name for name, _, is_complete in column_info if not is_complete
    ]
    return (
        _save_with_quarantine(valid_df, rejected_df, output, "profile"),
        incomplete_columns,
    )


def load_rate_files(files: DataFrame, output: str) -> DataFrame:
    """Load the records that match the declared types into the ``rates`` table."""
    header = list(RATE_TYPES)
    records = materialize(
        csv_files.check_types(csv_files.split_records(files, header), RATE_TYPES)
    )
    valid_df = census.parse_columns(
        csv_files.accepted_records(records, header), RATE_TYPES
    )
    return _save_with_quarantine(
        valid_df, csv_files.rejected_records(records), output, "rates"
    )


def profile_type_report(files: DataFrame) -> DataFrame:
    """Report each profile column's value counts by kind, and its type with and without labels."""
    records = materialize(csv_files.split_records(files, PROFILE_HEADER))
    valid_df = csv_files.accepted_records(records, PROFILE_HEADER).drop(*ORIGIN)
    state_stats = materialize(census.text_census(drop_description_row(valid_df)))
    label_stats = census.text_census(valid_df.filter(F.col("geo_id") == LABEL_ROW_ID))
    has_values = sum(F.col(f"n_{kind}") for kind in census.CELL_KINDS) > 0
    data_type = F.when(has_values, census.narrowest_type()).otherwise("string")
    types_with_labels = census.merge_column_stats(state_stats, label_stats).select(
        "column_name", data_type.alias("type_with_labels")
    )
    return state_stats.join(types_with_labels, "column_name").select(
        "column_name",
        data_type.alias("data_type"),
        "type_with_labels",
        "n_missing",
        F.expr("n_whole + n_decimal AS n_numeric"),
        F.col("n_other").alias("n_text"),
    )


def _export_rollup(files: DataFrame, output: str) -> DataFrame:
    return save_table(state_rollup(load_workbooks(files, output)), f"{output}/rollup")


def export_workbook_rollup(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Read all tract workbooks and save their roll-up by state."""
    return _export_rollup(read_delivery(spark, source, "access_workbooks"), output)


def prepare_from_files(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Read workbooks and CSV files, and save the state roll-up and the merged modelling table."""
    return merge_source_files(spark, source, output)[1]


def merge_source_files(
    spark: SparkSession, source: Source, output: str
) -> tuple[DataFrame, DataFrame]:
    """Return the merged table with ``LINEAGE_COLUMNS``, and a copy saved without them."""
    tract_files, profile_files, rate_files = (
        read_delivery(spark, source, name)
        for name in ("access_workbooks", "profile_files", "rate_files")
    )

    def prepare_rollup() -> DataFrame:
        return rename_state_to_name(_export_rollup(tract_files, output))

    def prepare_profile() -> DataFrame:
        saved, incomplete_columns = _load_profile(
            profile_files, output, as_text=PROFILE_KEYS
        )
        return _with_lineage(saved.drop(*incomplete_columns), LINEAGE_COLUMNS[0])

    def prepare_rates() -> DataFrame:
        return _with_lineage(
            label_rates(prune_rates(load_rate_files(rate_files, output))),
            LINEAGE_COLUMNS[1],
        )

    states, profiles, rates = run_concurrently(
        spark, prepare_rollup, prepare_profile, prepare_rates
    )
    # Offices resend records, so the join key may have any number of duplicates in the CSV sources.
    merged = inner_join(
        materialize(lookup_join(profiles, states, "name")), rates, "name"
    )
    merged = select_columns(merged, dict.fromkeys([*states.columns, *merged.columns]))
    return merged, save_table(merged.drop(*LINEAGE_COLUMNS), f"{output}/merged")


def _with_lineage(records: DataFrame, column_name: str) -> DataFrame:
    return records.withColumn(column_name, F.struct(*ORIGIN)).drop(*ORIGIN)
