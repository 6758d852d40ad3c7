"""Streaming ingestion of source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.domain import COUNT_COLUMNS, WORKBOOK_TYPES
from tractwise.plans.preparation import (
    rename_state_to_name,
    label_rates,
    state_rollup,
    drop_description_row,
)
from tractwise.runtime import run_concurrently
from tractwise.sources import filesystem
from tractwise.sources.files import (
    is_overlooked,
    read_skipped_files,
    stream_folder,
    build_stream_reader,
)
from tractwise.sources.workbooks import decode_workbooks
from tractwise.streaming.job import StreamJob

_SWEEP_INTERVAL_SECONDS = 60


class WorkbookIngest(StreamJob):
    """Ingests each workbook once into ``tracts`` or ``quarantine`` and records it in a ledger."""

    def start(self, files_df: DataFrame) -> StreamingQuery:
        return self._start(files_df, self._load)

    def watch(self, folder: str, backlog_bytes: int = 0) -> DataFrame:
        """Ingest the files in ``folder`` and return the ledger.

        Spark's file source skips empty and hidden files. These are copied to a staging table at
        startup and every minute thereafter, and are streamed from that table.
        """
        files_df = stream_folder(self.spark, folder, backlog_bytes)
        staging_path = f"{self.output}/swept"
        if not filesystem.exists(self.spark, staging_path):
            read_skipped_files(self.spark, []).write.parquet(staging_path)
        self._sweep(folder, staging_path)
        skipped_df = (
            build_stream_reader(self.spark)
            .schema(files_df.schema)
            .parquet(staging_path)
        )
        query = self.start(files_df.union(skipped_df))
        while not query.awaitTermination(_SWEEP_INTERVAL_SECONDS):
            self._sweep(folder, staging_path)
        return self.result()

    def result(self) -> DataFrame:
        """Return the ingestion ledger, with one row per file."""
        return self._table("ledger").read()

    def tracts(self) -> DataFrame:
        """Return all tract rows loaded so far."""
        return self._table("tracts").read()

    def quarantine(self) -> DataFrame:
        """Return the unreadable files and their error messages."""
        return self._table("quarantine").read()

    def _sweep(self, folder: str, staging_path: str) -> None:
        staged = (
            self.spark.read.schema("file_name string")
            .parquet(staging_path)
            .toArrow()["file_name"]
        )
        seen = set(staged.to_pylist())
        files = filesystem.list_files(self.spark, folder)
        if new_files := [
            file for file in files if is_overlooked(file) and file.name not in seen
        ]:
            read_skipped_files(self.spark, new_files).write.parquet(
                staging_path, mode="append"
            )

    def _load(self, files_df: DataFrame, version: int) -> None:
        rows_df, unreadable_df = decode_workbooks(files_df, WORKBOOK_TYPES)
        run_concurrently(
            self.spark,
            lambda: self._table("tracts").append(rows_df, version),
            lambda: self._table("quarantine").append(unreadable_df, version),
        )
        metrics = {
            "n_rows": F.count("*"),
            "n_states": F.count_distinct("state"),
            "pop2010": F.sum("pop2010"),
        }
        metrics_df = rows_df.groupBy("file_name").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        ledger_df = (
            files_df.select("file_name", "received_at")
            .join(unreadable_df, "file_name", "left")
            .join(metrics_df, "file_name", "left")
            .withColumn("status", F.expr("if(problem IS NULL, 'loaded', 'unreadable')"))
            .select("file_name", "received_at", "status", *metrics)
            .fillna(0, list(metrics))
        )
        # Write the ledger last so that it never lists a file whose rows are not yet committed.
        self._table("ledger").append(ledger_df, version)


class SourceMerge(StreamJob):
    """Emits a state's labelled row once its profile and its rate have both arrived.

    The delay between the two is unbounded, so the stream-stream join has no watermark and buffers
    rows in Spark's state store. The rollup of ``tracts`` is saved once, before the streams start.
    """

    def __init__(self, tracts: DataFrame, output: str, **options):
        super().__init__(tracts.sparkSession, output, **options)
        if not self._table("rollup").exists():
            self._table("rollup").replace(
                rename_state_to_name(state_rollup(tracts)).select(
                    "name", *COUNT_COLUMNS
                )
            )

    def start(self, profile_df: DataFrame, rates_df: DataFrame) -> StreamingQuery:
        labelled_df = label_rates(rates_df.select("name", "obesity"))
        joined_df = (
            drop_description_row(profile_df)
            .select("name", "geo_id")
            .join(labelled_df, "name")
        )
        merged_df = joined_df.join(self._table("rollup").read(), "name")
        merged_df = merged_df.select(
            "name", "geo_id", *COUNT_COLUMNS, "obesity", "obese"
        )
        return self._start(merged_df, self._table("merged").append)

    def result(self) -> DataFrame:
        return self._table("merged").read()
