import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, rows
from tractwise.functions.schema import MissingColumnError
from tractwise.operators import joins
from tractwise.operators.broadcasting import fits_broadcast


@pytest.fixture
def lopsided(spark):
    """Return skewed data: half the rows are duplicates with key 0, and a quarter have null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id END"
    return spark.range(0, 800, 1, 8).selectExpr(
        f"{key_expr} AS key", "'same' AS payload"
    )


def test_inner_join_fans_out_duplicate_keys_and_suffixes_conflicting_columns(spark):
    left_df = spark.createDataFrame(
        [("A", 1), ("A", 2), ("c", 3), (None, 4)], "key string, v int"
    )
    right_df = spark.createDataFrame(
        [("A", 5), ("A", 6), ("C", 7), (None, 8)], "key string, V int"
    )
    joined_df = joins.inner_join(left_df, right_df, "key")
    assert joined_df.columns == ["key", "v_x", "V_y"]
    assert rows(joined_df) == [("A", 1, 5), ("A", 1, 6), ("A", 2, 5), ("A", 2, 6)]


def test_missing_join_key_error_identifies_table(spark, lopsided):
    with pytest.raises(MissingColumnError, match="right table"):
        joins.join_all([lopsided, spark.range(1)], "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, lopsided, how):
    lookup_df = spark.range(0, 400, 3).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(lopsided, lookup_df, "key", how, rows_per_salt=50)
    assert rows(joined_df) == rows(lopsided.join(lookup_df, "key", how))


def test_salting_spreads_duplicate_rows_across_partitions(spark, as_if_large, lopsided):
    joined_df = joins.lookup_join(
        lopsided, spark.range(5).toDF("key"), "key", rows_per_salt=50
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 401 and max(partition_sizes) <= 200


def test_inner_join_handles_hot_keys_on_both_sides(spark, as_if_large, lopsided):
    right_df = spark.range(0, 90, 1, 4).selectExpr(
        "if(id < 60, id % 2 * 3, id) AS key", "id"
    )
    joined_df = joins.inner_join(lopsided, right_df, "key", rows_per_salt=10)
    assert rows(joined_df) == rows(lopsided.join(right_df, "key"))


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, as_if_large):
    hot_keys_df = spark.range(0, 96_000, 1, 4).selectExpr("id % 1200 AS key", "id")
    joined_df = joins.lookup_join(
        hot_keys_df, spark.range(1200).toDF("key"), "key", rows_per_salt=5
    )
    partition_ids_df = joined_df.select("key", F.spark_partition_id().alias("task"))
    key_stats = rows(
        partition_ids_df.groupBy("key").agg(F.count("*"), F.count_distinct("task") > 1)
    )
    assert key_stats == [(key, 80, True) for key in range(1200)]


def test_fits_broadcast_checks_size_in_bytes(spark):
    assert fits_broadcast(spark.range(0).selectExpr("'x' AS name"))
    assert fits_broadcast(spark.range(100).selectExpr("'x' AS name"))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat('x', 1000000) AS name")
    )
    assert not fits_broadcast(
        spark.range(100).selectExpr("array_repeat(id, 100000) AS numbers")
    )


def test_lookup_join_with_small_table_avoids_shuffle(spark, lopsided):
    joined_df = joins.lookup_join(lopsided, spark.range(5).toDF("key"), "key")
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)


def test_sampling_detects_hot_key(spark, as_if_large):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = joins.lookup_join(
        skewed_df, spark.range(1).toDF("key"), "key", rows_per_salt=5_000
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 15_000


def test_salted_cogroup_splits_hot_key_and_replicates_right_rows(spark, either_size):
    def count_group_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(
            {"key": left["key"][:1], "rows": [len(left)], "partners": [len(right)]}
        )

    skewed_df = spark.range(1000).selectExpr(
        "id AS name", "if(id < 990, 0L, 1L) AS key"
    )
    cogrouped = joins.salted_cogroup(
        skewed_df, spark.range(9).selectExpr("id % 3 AS key"), "key", 100
    )
    groups = rows(
        cogrouped.applyInArrow(count_group_rows, "key long, rows long, partners long")
    )
    assert [(key, n_right) for key, _, n_right in groups] == [(0, 3)] * 10 + [(1, 3)]
    group_sizes = [size for _, size, _ in groups]
    assert sum(group_sizes) == 1000 and max(group_sizes) < 150
