"""Failure recovery tests for streaming jobs. Failure-free runs are compared with SQL elsewhere."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.deliveries import backdate, replay_in_batches
from tests.helpers import assert_matches_sql, assert_same_rows, rows
from tests.workbook_builder import build_sheet_row, build_workbook
from tractwise import cli
from tractwise.functions.schema import MissingColumnError
from tractwise.plans.preparation import Sources
from tractwise.queries import streams_sql
from tractwise.queries.files import workbook_scan
from tractwise.sources import filesystem
from tractwise.sources.files import MAX_BATCH_BYTES_KEY
from tractwise.sources.tables import read_table
from tractwise.streaming import launch
from tractwise.streaming.ingest import SourceMerge, WorkbookIngest
from tractwise.streaming.monitors import ColumnMonitor, CorrelationMonitor, DailyMetrics
from tractwise.streaming.rollups import RevisedRollup, StateRollup
from tractwise.streaming.scoring import UnratedStateScoring

# (job class, first constructor argument, streamed tables, SQL for the expected result)
JOBS = [
    (StateRollup, "spark", ["food_access"], streams_sql.STREAM_STATE_ROLLUP),
    (RevisedRollup, "tracts", ["tract_revisions"], streams_sql.STREAM_REVISED_ROLLUP),
    (
        SourceMerge,
        "tracts",
        ["education_profile", "obesity_rates"],
        streams_sql.STREAM_MERGE_SOURCES,
    ),
    (ColumnMonitor, "spark", ["education_profile"], streams_sql.STREAM_COLUMN_PRUNING),
    (CorrelationMonitor, "rates", ["food_access"], streams_sql.STREAM_TARGET_CORR),
    (DailyMetrics, "spark", ["model_scores"], streams_sql.STREAM_DAILY_METRICS),
    (
        UnratedStateScoring,
        "sources",
        ["education_profile"],
        streams_sql.STREAM_KNN_SCORING,
    ),
]


class CrashingJob:
    """Job wrapper that fails the second batch twice: before, then after, its commit marker."""

    def __init__(self, job_factory, monkeypatch):
        self._build = job_factory
        self._job = job_factory()
        self.crashes = ["before", "after"]
        self._create_file = filesystem.create_file
        monkeypatch.setattr(filesystem, "create_file", self._create_or_crash)

    def _create_or_crash(self, spark, path, *content):
        crash = (
            self.crashes[0]
            if self.crashes and "/complete/000000000002-" in path
            else None
        )
        if crash != "before":
            self._create_file(spark, path, *content)
        if crash:
            raise OSError("stopped on purpose")

    def start(self, *streams):
        while True:
            query = self._job.start(*streams)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error)
                self.crashes.pop(0)
                self._job = self._build()

    def result(self):
        return self._job.result()


@pytest.mark.parametrize(
    ("kind", "given", "tables", "sql"),
    JOBS,
    ids=[job_class.__name__ for job_class, *_ in JOBS],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, kind, given, tables, sql
):
    sources = Sources.read(spark, awkward_dir)
    inputs = {
        "spark": spark,
        "sources": sources,
        "tracts": sources.tracts,
        "rates": sources.rates,
    }
    job = CrashingJob(lambda: kind(inputs[given], str(tmp_path)), monkeypatch)
    result = replay_in_batches(
        job, *(read_table(spark, awkward_dir, name) for name in tables), deliveries=4
    )
    assert job.crashes == []
    assert_matches_sql(result, sql, awkward_dir)


def test_workbooks_load_exactly_once_across_restarts(
    spark, medium_dir, tmp_path, monkeypatch
):
    files = read_table(spark, medium_dir, "access_workbooks")
    ingest_log = replay_in_batches(
        CrashingJob(lambda: WorkbookIngest(spark, str(tmp_path)), monkeypatch), files
    )
    job = WorkbookIngest(spark, str(tmp_path))
    batch_df = workbook_scan(spark, medium_dir)
    assert_same_rows(job.tracts(), batch_df)
    assert rows(ingest_log, "file_name", "received_at") == rows(
        files, "file_name", "received_at"
    )
    aggregates = F.count("*"), F.count_distinct("state"), F.zeroifnull(F.sum("pop2010"))
    assert_same_rows(
        ingest_log.filter("n_rows > 0").drop("received_at", "status"),
        batch_df.groupBy("file_name").agg(*aggregates),
    )
    unreadable = rows(ingest_log.filter("status = 'unreadable'"), "file_name")
    assert unreadable == rows(job.quarantine(), "file_name") != []


def test_ingests_workbooks_from_directory(spark, tmp_path):
    input_dir = tmp_path / "access_workbooks"
    input_dir.mkdir()
    content = build_workbook(
        build_sheet_row("state", "pop2010") + build_sheet_row("Aland", 4)
    )
    late_files = {"its copy.xlsx": content, "_hidden.xlsx": content, "failed.xlsx": b""}
    for days, files in ((0, {"first.xlsx": content}), (30, late_files), (0, {})):
        for name in files:
            (input_dir / name).write_bytes(files[name])
            backdate(input_dir / name, days)
        ingest_log = launch.workbook_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(ingest_log, "file_name", "status", "pop2010") == [
        ("_hidden.xlsx", "loaded", 4),
        ("failed.xlsx", "unreadable", 0),
        ("first.xlsx", "loaded", 4),
        ("its copy.xlsx", "loaded", 4),
    ]


def test_state_with_missing_feature_is_reported_as_unscorable(
    spark, awkward_dir, tmp_path
):
    sources = Sources.read(spark, awkward_dir)
    job = UnratedStateScoring(sources, str(tmp_path))
    profile = sources.profile.withColumn(
        "whole", F.expr("if(name = 'State 3', '(X)', whole)")
    )
    assert rows(replay_in_batches(job, profile, deliveries=1), "name") == [
        ("#hash",),
        ("State 40",),
    ]
    assert rows(job.unscorable()) == [("State 3",)]


def test_empty_stream_keeps_all_columns(spark, awkward_dir, tmp_path):
    profile = read_table(spark, awkward_dir, "education_profile").limit(0)
    report = replay_in_batches(
        ColumnMonitor(spark, str(tmp_path)), profile, deliveries=2
    )
    assert rows(report, "kept") == [(True,)] * (len(profile.columns) - 2)


def test_each_cli_run_processes_only_new_files(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "food_access.parquet"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    command = ["stream-state-rollup", "--source", str(tmp_path), "--output", output_dir]
    tracts = pq.read_table(f"{awkward_dir}/food_access.parquet")
    for index, part in enumerate([tracts[:100], tracts[100:]]):
        pq.write_table(part, input_dir / f"{index}.parquet")
        backdate(input_dir / f"{index}.parquet", days=30 * index)
        cli.main(command)
    cli.main(command)
    rollup = StateRollup(spark, output_dir).result()
    assert_matches_sql(rollup, streams_sql.STREAM_STATE_ROLLUP, awkward_dir)
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()


def test_batch_byte_limit_defers_files_without_dropping_them(
    spark, awkward_dir, tmp_path
):
    profile = read_table(spark, awkward_dir, "education_profile")
    profile.repartition(6).write.parquet(str(tmp_path / "education_profile.parquet"))
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1")
    try:
        report = launch.column_pruning(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert_matches_sql(report, streams_sql.STREAM_COLUMN_PRUNING, awkward_dir)
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 6


def test_single_file_is_streamed_once_in_multiple_batches(spark, awkward_dir, tmp_path):
    for _ in range(2):
        report = launch.column_pruning(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(report, streams_sql.STREAM_COLUMN_PRUNING, awkward_dir)
    assert (
        len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == launch.BACKLOG_BATCHES
    )


def test_stream_missing_required_column_raises(spark, awkward_dir, tmp_path):
    scores = read_table(spark, awkward_dir, "model_scores").drop("prediction")
    scores.write.parquet(str(tmp_path / "model_scores.parquet"))
    with pytest.raises(MissingColumnError, match="prediction"):
        launch.daily_metrics(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize("bucket_rows", [100, 1_000_000])
def test_long_stream_compacts_upserts(
    spark, awkward_dir, tmp_path, monkeypatch, bucket_rows
):
    monkeypatch.setattr("tractwise.sources.versioned.MAX_PENDING_UPSERTS", 1)
    monkeypatch.setattr("tractwise.plans.corrections.TRACTS_PER_BUCKET", bucket_rows)
    tracts = read_table(spark, awkward_dir, "food_access")
    job = CrashingJob(lambda: RevisedRollup(tracts, str(tmp_path)), monkeypatch)
    rollup = replay_in_batches(job, read_table(spark, awkward_dir, "tract_revisions"))
    assert_matches_sql(rollup, streams_sql.STREAM_REVISED_ROLLUP, awkward_dir)


def test_streams_corrections_without_broadcast_joins(
    spark, as_if_large, awkward_dir, tmp_path
):
    rollup = launch.revised_rollup(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rollup, streams_sql.STREAM_REVISED_ROLLUP, awkward_dir)
