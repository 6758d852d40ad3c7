"""Streaming job entry points that take a source and an output directory, like the batch jobs.

Each run processes the files not yet recorded in the job's checkpoint and returns the saved result.
With a ``trigger`` option such as ``{"processingTime": "1 minute"}``, it keeps running instead.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tractwise.domain import (
    MEASURE_COLUMNS,
    PROFILE_KEYS,
    REVISION_TYPES,
    SCORE_TYPES,
    TRACT_TYPES,
)
from tractwise.functions.schema import numeric_columns, quoted
from tractwise.operators.columns import select_columns
from tractwise.plans.preparation import Sources, read_rates, read_tracts
from tractwise.sources import filesystem
from tractwise.sources.files import BACKLOG_BATCHES, is_packed, build_stream_reader
from tractwise.sources.locations import Source, locate
from tractwise.sources.tables import read_table
from tractwise.streaming.ingest import SourceMerge, WorkbookIngest
from tractwise.streaming.job import StreamJob
from tractwise.streaming.monitors import ColumnMonitor, CorrelationMonitor, DailyMetrics
from tractwise.streaming.rollups import RevisedRollup, StateRollup
from tractwise.streaming.scoring import UnratedStateScoring


def state_rollup(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Incrementally update the state rollup as tracts arrive."""
    column_types = {name: TRACT_TYPES[name] for name in ("state", *MEASURE_COLUMNS)}
    return _run_job(
        StateRollup(spark, output, **options), source, food_access=column_types
    )


def revised_rollup(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Apply incoming revisions to the rollup of the published tracts."""
    job = RevisedRollup(read_tracts(spark, source), output, **options)
    return _run_job(job, source, tract_revisions=REVISION_TYPES)


def workbook_ingest(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Ingest each incoming workbook into the tract table once and record it in the file ledger."""
    job = WorkbookIngest(spark, output, **options)
    if is_packed(spark, source, "access_workbooks"):
        column_types = {
            "file_name": "string",
            "received_at": "timestamp_ntz",
            "content": "binary",
        }
        return _run_job(job, source, access_workbooks=column_types)
    input_dir = locate(source, "access_workbooks", suffix="")
    return job.watch(input_dir, _get_backlog_bytes(job, input_dir))


def merge_sources(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Write each state's labelled row once both its profile and its rate have arrived."""
    job = SourceMerge(read_tracts(spark, source), output, **options)
    profile_types = dict.fromkeys(PROFILE_KEYS, "string")
    rate_types = {"name": "string", "obesity": "double"}
    return _run_job(
        job, source, education_profile=profile_types, obesity_rates=rate_types
    )


def column_pruning(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Track the completeness and inferred type of each profile column as rows arrive."""
    column_types = dict.fromkeys(
        read_table(spark, source, "education_profile").columns, "string"
    )
    return _run_job(
        ColumnMonitor(spark, output, **options), source, education_profile=column_types
    )


def target_correlations(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Update each tract measure's correlation with the obesity label as tracts arrive."""
    job = CorrelationMonitor(read_rates(spark, source), output, **options)
    tracts = read_table(spark, source, "food_access")
    column_types = dict(
        select_columns(tracts, ["state", *numeric_columns(tracts)]).dtypes
    )
    return _run_job(job, source, food_access=column_types)


def daily_metrics(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Update each model's daily metrics as score records arrive."""
    return _run_job(
        DailyMetrics(spark, output, **options), source, model_scores=SCORE_TYPES
    )


def knn_scoring(
    spark: SparkSession, source: Source, output: str, **options
) -> DataFrame:
    """Score states that have no obesity rate using k-NN as their profiles arrive."""
    job = UnratedStateScoring(Sources.read(spark, source), output, **options)
    column_types = dict.fromkeys([*PROFILE_KEYS, *job.profile_features], "string")
    return _run_job(job, source, education_profile=column_types)


def _run_job(job: StreamJob, source: Source, **schemas: Mapping[str, str]) -> DataFrame:
    """Run the job with one input stream per named table, reading only the declared columns."""
    return job.run(
        *(
            _read_table_stream(job, source, *table_spec)
            for table_spec in schemas.items()
        )
    )


def _read_table_stream(
    job: StreamJob, source: Source, table_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    spark = job.spark
    path = locate(source, table_name)
    if filesystem.is_file(spark, path):
        path = f"{job.output}/inbox/{table_name}"
        _ensure_table_split(
            select_columns(
                read_table(spark, source, table_name, list(column_types)), column_types
            ),
            path,
        )
    elif filesystem.size(spark, path):
        # Validate the existing files, since the Parquet reader fills missing columns with nulls.
        read_table(spark, source, table_name, list(column_types))

    schema = ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in column_types.items()
    )
    return (
        build_stream_reader(spark, _get_backlog_bytes(job, path))
        .schema(schema)
        .parquet(path)
    )


def _get_backlog_bytes(job: StreamJob, input_dir: str) -> int:
    """Return the input size in bytes, or 0 for long-running jobs, which use only the batch limit."""
    return 0 if job.keeps_running else filesystem.size(job.spark, input_dir)


def _ensure_table_split(df: DataFrame, staging_dir: str) -> None:
    """Stage a single-file table as multiple files, since Spark streams directories file by file."""
    spark = df.sparkSession
    marker_path = f"{staging_dir}.complete"
    if not filesystem.exists(spark, marker_path):
        num_files = BACKLOG_BATCHES * df.rdd.getNumPartitions()
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
        writer.parquet(staging_dir, mode="overwrite")
        filesystem.create_file(spark, marker_path)
