import hashlib
import itertools
import math
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, rows
from tractwise.operators import ranking, splits


def make_labelled_df(spark, count: int, positives: int = 0):
    return spark.range(count).selectExpr(
        "'s' || id AS name", f"int(id < {positives}) AS label"
    )


def test_running_totals_span_partitions_and_preserve_null_groups(spark, as_if_large):
    df = (
        spark.range(300)
        .selectExpr("id", "if(id % 3 = 0, NULL, 'a') AS side")
        .repartition(5)
    )
    totals_df = ranking.running_totals(
        df, [F.desc("id")], {"sum": F.col("id")}, by=["side"]
    )
    expected = []
    for ids in (range(297, -1, -3), [i for i in range(299, 0, -1) if i % 3]):
        expected += [
            (i, running_sum, sum(ids))
            for i, running_sum in zip(ids, itertools.accumulate(ids))
        ]
    assert rows(totals_df, "id", "sum", "sum_total") == sorted(expected)


def test_rows_are_dropped_by_position_and_renumbered(spark, as_if_large):
    result_df = ranking.drop_rows_at(
        spark.range(50).repartition(7), [F.desc("id")], [30, 0, 30, 99]
    )
    old_positions = [position for position in range(1, 50) if position != 30]
    assert rows(result_df) == sorted(
        (49 - old_pos, old_pos, new_pos)
        for new_pos, old_pos in enumerate(old_positions)
    )


def test_label_encode_orders_by_code_point_and_preserves_nulls(spark, as_if_large):
    values = ["b", "\U0001f30d", "￮", "B", "", "b", None]
    df = spark.createDataFrame([(value,) for value in values], "`the.state` string")
    codes = {value: code for code, value in enumerate(sorted(set(values) - {None}))}
    encoded_df = ranking.label_encode(df, "the.state", "code")
    assert Counter(rows(encoded_df)) == Counter(
        (value, codes.get(value)) for value in values
    )


def test_top_n_avoids_global_sort(spark):
    top_df = ranking.top_n(spark.range(100), [F.desc("id")], 2)
    assert rows(top_df) == [(98, 2), (99, 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


@pytest.mark.parametrize("count", [0, 1, 15, 51, 30_000])
def test_holdout_is_exactly_first_20_percent_in_hash_order(spark, count):
    names = [f"s{i}" for i in range(count)]
    names.sort(key=lambda name: hashlib.md5(f"42:{name}".encode()).hexdigest())
    train_df, test_df = splits.train_test(make_labelled_df(spark, count).repartition(3))
    assert {name for (name,) in rows(test_df, "name")} == set(
        names[: math.ceil(count / 5)]
    )
    assert train_df.count() + test_df.count() == count


def test_holdout_avoids_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        splits.holdout(make_labelled_df(spark, 100))
    )


def test_rows_with_same_key_are_assigned_to_same_split(spark):
    split_df = splits.holdout(spark.range(99).selectExpr("id % 3 AS name"))
    assert sorted(Counter(rows(split_df)).values()) == [33, 33, 33]


def test_folds_preserve_class_proportions_regardless_of_partitioning(
    spark, as_if_large
):
    folds_df = splits.stratified_folds(make_labelled_df(spark, 51, positives=33), 5)
    sizes = [size for *_, size in rows(folds_df.groupBy("label", "fold").count())]
    assert sizes == [4, 4, 4, 3, 3, 7, 7, 7, 6, 6]
    assert rows(
        splits.stratified_folds(make_labelled_df(spark, 51, 33).repartition(11), 5)
    ) == rows(folds_df)


def test_class_positions_follow_hash_order_with_null_and_duplicate_keys(
    spark, as_if_large
):
    names = [f"s{i}" for i in range(300)] + ["s7", "", None]
    df = spark.createDataFrame(
        [(name, None) for name in names], "name string, label int"
    )
    sorted_names = sorted(
        names[:-1], key=lambda name: hashlib.md5(f"fold:42:{name}".encode()).hexdigest()
    )
    positions = rows(splits.class_positions(df), "class_position", "name")
    assert positions == list(enumerate([None, *sorted_names]))
    assert rows(splits.class_positions(df.limit(0))) == []


def test_hash_ties_are_broken_by_sequence_number(spark):
    df = splits.make_key_unique(
        spark.range(9).selectExpr("'s' AS name", "0 AS label", "id"), ["id"]
    )
    positions = rows(splits.class_positions(df.repartition(3)), "class_position", "id")
    assert positions == list(enumerate(range(9)))


def test_hash_sort_key_is_shuffled_as_16_bytes(spark):
    with patch.object(
        splits, "number_rows", wraps=ranking.number_rows
    ) as number_rows_spy:
        splits.class_positions(make_labelled_df(spark, 100))
    hashed_df, order_by = number_rows_spy.call_args.args[:2]
    assert rows(hashed_df.select(F.octet_length(order_by[0])).distinct()) == [(16,)]


def test_invalid_split_parameters_raise(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.holdout(make_labelled_df(spark, 5), test_fraction=1)
    with pytest.raises(ValueError, match="at least 2 folds"):
        splits.stratified_folds(make_labelled_df(spark, 5), 1)


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = make_labelled_df(spark, 20_000)
    sample = rows(splits.draw_sample(df, 64, 20_000))
    assert len(sample) == 64
    assert rows(splits.draw_sample(df.repartition(9), 64, 20_000)) == sample
