from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import rows
from tractwise import runtime
from tractwise.sources import versioned
from tractwise.sources.versioned import VersionedTable


def make_key_value_df(spark, *data):
    return runtime.create_literal_df(spark, data, "key string, value int")


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = VersionedTable(spark, str(tmp_path), ["key"])
    keyed_table.replace(
        make_key_value_df(spark, ("a", 1), ("a", 1), ("b", 2), ("b", 2), ("c", 3))
    )
    return keyed_table


def test_upsert_updates_inserts_and_deletes_rows(spark, table):
    table.upsert(
        make_key_value_df(spark, ("a", 5), ("c", None), ("d", 6)),
        delete=F.isnull("value"),
    )
    table.upsert(
        make_key_value_df(spark, ("c", 7), ("d", None)), delete=F.isnull("value")
    )
    assert rows(table.read()) == [("a", 5), ("b", 2), ("b", 2), ("c", 7)]
    assert rows(table.read(before=2)) == [("a", 5), ("b", 2), ("b", 2), ("d", 6)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    log_table = VersionedTable(spark, str(tmp_path))
    for version in (1, 2, 2):
        log_table.append(make_key_value_df(spark, ("a", version)), version)
    assert rows(log_table.read()) == [("a", 1), ("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = rows(table.read())
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS key", "int(1 / (id - 3)) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert rows(table.read()) == rows_before
    table.upsert(make_key_value_df(spark, ("a", 9)))
    assert rows(table.read())[0] == ("a", 9)


@pytest.mark.parametrize(("size", "base_is_rewritten"), [(3, True), (20_000, False)])
def test_pending_upserts_are_compacted(
    spark, tmp_path, monkeypatch, size, base_is_rewritten
):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", 2)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(
        spark.range(0, size, 1, 1).selectExpr("string(id) AS key", "-1 AS value")
    )
    expected = dict(rows(table.read()))
    for i in range(4):
        assert table.superseded() == []
        changes = {"0": i, f"new {i}": i} | ({"1": None} if i == 0 else {})
        table.upsert(
            make_key_value_df(spark, *changes.items()), delete=F.isnull("value")
        )
        expected |= changes
    snapshot_df = table.read()
    assert rows(snapshot_df) == sorted(
        item for item in expected.items() if item[1] is not None
    )

    def parse_commits(directories) -> set[str]:
        name_parts = (Path(directory).name.split("-") for directory in directories)
        return {f"{operation} {int(version)}" for version, operation, _ in name_parts}

    active_commits = parse_commits(
        Path(file).parent for file in snapshot_df.inputFiles()
    )
    base_commits = {"replace 3"} if base_is_rewritten else {"replace 0", "combined 3"}
    assert active_commits == base_commits | {"upsert 4"}
    assert (
        parse_commits(table.superseded())
        == {"replace 0", "upsert 1", "upsert 2", "upsert 3"} - base_commits
    )


def test_invalid_operations_raise(spark, table, tmp_path):
    unkeyed_table = VersionedTable(spark, str(tmp_path / "plain"))
    with pytest.raises(FileNotFoundError):
        unkeyed_table.read()
    with pytest.raises(ValueError):
        unkeyed_table.upsert(make_key_value_df(spark))
    with pytest.raises(ValueError):
        table.append(make_key_value_df(spark))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert runtime.new_scratch_path(spark).startswith(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(5))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], buckets=8)
    table.replace(spark.range(200).selectExpr("id", "'old' AS value"))
    table.upsert(spark.range(1).selectExpr("id", "'new' AS value"))
    # Corrupt the buckets that should be pruned so the read fails if it scans them.
    for file in tmp_path.glob("data/*/_bucket=[0-9]/*.parquet"):
        if not {0, 1} & set(pq.ParquetFile(file).read()["id"].to_pylist()):
            file.write_bytes(b"not Parquet")
    assert rows(table.read(only=spark.range(2))) == [(0, "new"), (1, "old")]
