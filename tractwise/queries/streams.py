"""Queries that replay stored tables through a new streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.runtime import new_scratch_path
from tractwise.streaming import launch


def stream_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all tracts and return the state rollup."""
    return launch.state_rollup(spark, data_dir, new_scratch_path(spark))


def stream_revised_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all tract revisions and return the updated state rollup."""
    return launch.revised_rollup(spark, data_dir, new_scratch_path(spark))


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all workbooks and return the file ingestion log."""
    return launch.workbook_ingest(spark, data_dir, new_scratch_path(spark))


def stream_merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all profiles and rates and return the merged state records."""
    return launch.merge_sources(spark, data_dir, new_scratch_path(spark))


def stream_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all profile rows and return the pruning decision for each column."""
    return launch.column_pruning(spark, data_dir, new_scratch_path(spark))


def stream_target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all tracts and return each measure's correlation with the label."""
    return launch.target_correlations(spark, data_dir, new_scratch_path(spark))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all score records and return daily metrics for each model."""
    return launch.daily_metrics(spark, data_dir, new_scratch_path(spark))


def stream_knn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all profiles and return predictions for states without an obesity rate."""
    return launch.knn_scoring(spark, data_dir, new_scratch_path(spark))
