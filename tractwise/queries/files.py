"""Queries that ingest raw files or write tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.columns import unpivot_cells
from tractwise.plans import audit, comparison, deliveries
from tractwise.plans.preparation import merged_overview, read_tracts, state_rollup
from tractwise.runtime import new_scratch_path
from tractwise.sources.csv_files import ORIGIN
from tractwise.sources.files import read_delivery
from tractwise.sources.tables import save_csv, save_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile files into one typed table and return it unpivoted."""
    files = read_delivery(spark, data_dir, "profile_files")
    saved = deliveries.load_profile_files(files, new_scratch_path(spark))
    return unpivot_cells(saved, ORIGIN).drop("data_type")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type of each profile file column and the values that determine it."""
    return deliveries.profile_type_report(
        read_delivery(spark, data_dir, "profile_files")
    )


def rate_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rate files with their declared schema, quarantining records that do not match."""
    files = read_delivery(spark, data_dir, "rate_files")
    return deliveries.load_rate_files(files, new_scratch_path(spark))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first sheet of every workbook into one typed tract table."""
    files = read_delivery(spark, data_dir, "access_workbooks")
    return deliveries.load_workbooks(files, new_scratch_path(spark))


def workbook_rollup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the state rollup of all workbooks."""
    return deliveries.export_workbook_rollup(spark, data_dir, new_scratch_path(spark))


def prepare_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table from the raw files and return an overview of it."""
    return merged_overview(
        deliveries.prepare_from_files(spark, data_dir, new_scratch_path(spark))
    )


def study_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end on the raw files and return its report on five classifiers."""
    return comparison.study_from_files(spark, data_dir, new_scratch_path(spark))


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log with the ingestion outcome of each delivered file and its records."""
    return audit.audit_deliveries(spark, data_dir, new_scratch_path(spark))


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the state rollup as Parquet and CSV, read both back and return their union."""
    output = new_scratch_path(spark)
    parquet_df = save_table(
        state_rollup(read_tracts(spark, data_dir)), f"{output}/parquet"
    )
    csv_df = save_csv(parquet_df, f"{output}/csv")
    return parquet_df.select(F.lit("parquet").alias("file_format"), "*").union(
        csv_df.select(F.lit("csv"), "*")
    )
