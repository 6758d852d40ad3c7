import math
import operator

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import (
    collect_arrays,
    assert_same_rows,
    make_examples_df,
    get_physical_plan,
    rows,
)
from tractwise.functions.schema import MissingColumnError
from tractwise.operators import correlation, features
from tractwise.operators.joins import LookupTable
from tractwise.operators.reduction import reduce_batches
from tractwise.plans import exploration, preparation
from tractwise.runtime import materialize
from tractwise.sources.tables import save_table


@pytest.fixture
def table(spark):
    data = [
        ("a", 1, 5, math.inf, None, True, 31.0, 7),
        ("b", 0, 6, 1.0, 2, False, 20.0, 7),
    ]
    schema = "id string, y int, `x.1` long, wild double, gappy int, ok boolean, rate double, c int"
    return spark.createDataFrame(data, schema)


def test_feature_table_selects_only_finite_numeric_columns(table, tmp_path):
    examples_df = features.feature_table(table, "id", "y", exclude=["rate"])
    assert rows(examples_df) == [("a", 1, [5.0, 7.0]), ("b", 0, [6.0, 7.0])]
    assert features.feature_names(save_table(examples_df, str(tmp_path / "saved"))) == [
        "x.1",
        "c",
    ]


@pytest.mark.parametrize(
    "names", [("key", "y", []), ("id", "label", []), ("id", "y", ["bmi"])]
)
def test_missing_key_label_or_excluded_column_raises(table, names):
    with pytest.raises(MissingColumnError):
        features.feature_table(table, *names)


def test_standardize_uses_population_stddev_and_maps_constants_to_zero(
    spark, as_if_large
):
    vectors = np.column_stack([np.arange(50.0) ** 2, np.full(50, 0.1)])
    (z_scores,) = collect_arrays(
        features.standardize(make_examples_df(spark, vectors)), "features"
    )
    squares = vectors[:, 0]
    assert z_scores[:, 0] == pytest.approx((squares - squares.mean()) / squares.std())
    assert not z_scores[:, 1].any()


def test_standardize_can_fit_on_separate_dataframe(spark):
    scaled_df = features.standardize(
        make_examples_df(spark, [7]), fit_on=make_examples_df(spark, [1, 5])
    )
    assert rows(scaled_df, "features") == [([2.0],)]


@pytest.fixture(scope="module")
def measures():
    rng = np.random.default_rng(0)
    base = rng.normal(size=400)
    pdf = pd.DataFrame({"plain": base, "y": (base + rng.normal(size=400) > 0) * 1.0})
    pdf["gappy"] = np.where(rng.random(400) < 0.3, np.nan, base + rng.normal(size=400))
    pdf["wild"] = np.where(rng.random(400) < 0.1, np.inf, -base)
    pdf["constant"] = 0.1
    pdf["constant beside gappy"] = np.where(pdf["gappy"].isna(), base, 0.7)
    pdf["single"] = np.where(np.arange(400) == 9, 1.0, np.nan)
    pdf["empty"] = np.nan
    return pdf


def reference_pearson(pdf: pd.DataFrame, a: str, b: str) -> tuple[int, float | None]:
    finite_pdf = pdf[np.isfinite(pdf[a]) & np.isfinite(pdf[b])]
    is_defined = finite_pdf[a].nunique() > 1 and finite_pdf[b].nunique() > 1
    return len(finite_pdf), (
        float(np.corrcoef(finite_pdf[a], finite_pdf[b])[0, 1]) if is_defined else None
    )


def test_correlations_use_pairwise_complete_rows(spark, as_if_large, measures):
    df = materialize(spark.createDataFrame(pa.table(measures)).repartition(5))
    expected_matrix = [
        (a, b, *reference_pearson(measures, a, b)) for a in measures for b in measures
    ]
    assert_same_rows(correlation.correlation_matrix(df), expected_matrix)
    expected_target_corrs = [
        (a, *reference_pearson(measures, a, "y")) for a in measures
    ]
    assert_same_rows(correlation.target_correlations(df, "y"), expected_target_corrs)


def test_merged_partial_moments_match_full_dataset(spark, measures):
    df = spark.createDataFrame(pa.table(measures))
    partial_moments = [
        correlation.target_moments(df.filter(predicate), "y")
        for predicate in ("y = 0", "y = 1")
    ]
    expected_df = correlation.target_correlations(df, "y")
    assert_same_rows(
        correlation.merge_moments(*partial_moments).select(*expected_df.columns),
        expected_df,
    )


def test_correlations_preserve_precision_with_large_offset(spark, as_if_large):
    df = spark.range(0, 500, 1, 4).selectExpr("1e15 + id % 7 AS far", "id % 7 AS near")
    matrix_df = correlation.correlation_matrix(df)
    assert [r for *_, r in rows(matrix_df)] == pytest.approx([1] * 4, 1e-12)
    partial_moments = [
        correlation.target_moments(df.filter(predicate), "far")
        for predicate in ("id < 9", "id >= 9")
    ]
    for corr_df in (
        correlation.target_correlations(df, "near"),
        correlation.merge_moments(*partial_moments),
    ):
        assert [r for (r,) in rows(corr_df, "r")] == pytest.approx([1] * 2, 1e-12)


def test_salted_tract_join_prunes_unused_string_columns(
    spark, as_if_large, small_dir, monkeypatch
):
    monkeypatch.setattr(
        exploration, "target_moments", lambda joined_df, *_, **__: joined_df
    )
    tracts_df = preparation.read_tracts(spark, small_dir)
    label_lookup = LookupTable(
        tracts_df.selectExpr("state", "1 AS obese").distinct(), "state", 50
    )
    plan = get_physical_plan(exploration.tract_label_moments(tracts_df, label_lookup))
    assert "_salt_per" in plan and "remarks" not in plan and "county" not in plan


def test_empty_table_has_undefined_correlations(spark):
    assert rows(correlation.correlation_matrix(spark.range(0))) == [
        ("id", "id", 0, None)
    ]
    assert rows(correlation.target_correlations(spark.range(0), "id")) == [
        ("id", 0, None)
    ]


def test_missing_target_column_raises(spark):
    with pytest.raises(MissingColumnError, match="obese"):
        correlation.target_correlations(spark.range(3), "obese")


def test_ranking_ignores_rounding_error_and_sorts_nulls_last(spark):
    data = [("b", 0.5 + 1e-12), ("a", 0.5), ("c", None), ("d", -0.9)]
    corr_df = spark.createDataFrame(data, "feature string, r double")
    signed_ranks = rows(correlation.rank_signed(corr_df), "rank", "feature")
    assert [name for _, name in signed_ranks] == list("abdc")
    magnitude_ranks = rows(correlation.rank_by_magnitude(corr_df), "rank", "feature")
    assert [name for _, name in magnitude_ranks] == list("dab")


def test_tree_reduce_combines_many_partitions(spark):
    df = spark.range(0, 20, 1, 27)
    assert reduce_batches(df, len, operator.add, fan_in=3) == 20
