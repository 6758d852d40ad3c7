import math
from unittest.mock import patch

import pytest

from tests.helpers import get_physical_plan, rows
from tractwise.functions.cells import MISSING_TOKENS
from tractwise.functions.schema import MissingColumnError, literal
from tractwise.operators import census, columns
from tractwise.operators.summaries import (
    merge_partial_aggregates,
    summarize,
    to_partial_aggregates,
    with_summary,
)
from tractwise.plans.preparation import read_tracts


@pytest.fixture
def gappy(spark):
    data = [(None, math.nan, None, math.inf, "NA"), (1, 1.0, None, 2.0, "")]
    return spark.createDataFrame(
        data, "a int, b float, c string, `d.e` double, `f g` string"
    )


def test_prunes_columns_with_any_missing_value(gappy):
    assert census.prune_columns(gappy).columns == ["d.e", "f g"]
    assert census.prune_columns(gappy, keep=["b"]).columns == ["b", "d.e", "f g"]


def test_empty_input_keeps_all_columns(gappy):
    assert census.prune_columns(gappy.limit(0)).columns == gappy.columns
    assert census.text_census(gappy.select("c", "f g").limit(0)).count() == 2


def test_prunes_columns_only_on_exact_marker_match(spark):
    data = [("(X)", "(x)", "a(X)", "(X) ", 1), ("1", None, "1", "1", 2)]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, e int")
    assert census.prune_columns(df, gaps=False, markers=["(X)"]).columns == list("bcde")


def test_type_inference_considers_every_value(spark):
    cases = {
        "bigint": [
            "0",
            " -7 ",
            "+007",
            "9223372036854775807",
            "-9223372036854775808",
            "NA",
            None,
        ],
        "double": ["9223372036854775808", "1.", ".5", "-1E-3", "1e999"],
        "string": [
            "1,000",
            "1d",
            "0x10",
            "Infinity",
            "1\n",
            "\t1",
            "٣",
            ".",
            "1e",
            " ",
            " NA",
        ],
    }
    cells = [
        (cell, data_type) for data_type, examples in cases.items() for cell in examples
    ]
    schema = ", ".join(f"c{i} string" for i in range(len(cells)))
    df = spark.createDataFrame(
        [["1"] * len(cells), [cell for cell, _ in cells]], schema
    )
    assert census.infer_types(df) == {
        f"c{i}": data_type for i, (_, data_type) in enumerate(cells)
    }


def test_every_missing_token_becomes_null(spark):
    df = spark.createDataFrame([(token,) for token in MISSING_TOKENS], "a string")
    assert census.infer_types(df) == {"a": "double"}
    assert census.parse_columns(df, {"a": "string"}).dropna().count() == 0


def test_cleaning_can_drop_all_non_key_columns(spark):
    df = spark.createDataFrame([("NA", "(X)")], "name string, a string")
    cleaned = census.clean_text_table(df, ["(X)"], keep=["name"])
    assert rows(cleaned) == [("NA",)]
    assert rows(census.clean_text_table(cleaned, [], keep=["name"])) == [("NA",)]
    assert rows(columns.unpivot_cells(cleaned, ["name"])) == []


def test_unknown_or_duplicate_column_names_raise(gappy):
    with pytest.raises(MissingColumnError, match="county"):
        columns.drop_columns(gappy, "a", "county")
    with pytest.raises(MissingColumnError, match="state"):
        columns.rename_columns(gappy, {"state": "name"})
    with pytest.raises(ValueError, match="repeat"):
        columns.rename_columns(gappy, {"a": "B"})


def test_columns_can_swap_names(gappy):
    swapped = columns.rename_columns(gappy, {"a": "d.e", "d.e": "a"})
    remaining = columns.drop_columns(swapped, "b", "c", "f g")
    assert remaining.dtypes == [("d.e", "int"), ("a", "double")]


def test_select_numeric_excludes_booleans_and_numeric_strings(spark):
    df = spark.createDataFrame(
        [(1, 2.0, True, "5")], "a int, b double, c boolean, d string"
    )
    assert columns.select_numeric(df).columns == ["a", "b"]


def test_threshold_label_is_inclusive_and_zero_for_missing_values(spark):
    values = [29.99, 30.0, 30.01, None, math.nan]
    df = spark.createDataFrame(enumerate(values), "id int, x double")
    labelled = columns.threshold_label(df, "x", 30, "high")
    assert [high for _, high in rows(labelled, "id", "high")] == [0, 1, 1, 0, 0]


@pytest.fixture
def details(spark):
    data = [("A", 100, 1.0), ("A", 900, 0.0), ("A", None, math.nan)]
    data += [(None, 5, 1.0), ("B", None, None)]
    return spark.createDataFrame(data, "key string, people long, flag double")


def test_summaries_skip_missing_keys_and_values(details):
    summary = summarize(details, ["key"], ["people"], ["flag"])
    assert rows(summary) == [("A", 3, 1000, 0.5), ("B", 1, 0, None)]


def test_partial_aggregates_support_retractions(details):
    agg_spec = (["key"], ["people"], ["flag"])
    retractions = to_partial_aggregates(
        details.filter("people = 900"), *agg_spec, sign=-1
    )
    aggregates = merge_partial_aggregates(
        to_partial_aggregates(details, *agg_spec).union(retractions), ["key"]
    )
    summary = with_summary(aggregates, ["people"], ["flag"]).select(
        "key", "n_rows", "people", "flag"
    )
    assert rows(summary) == [("A", 2, 100, 1.0), ("B", 1, 0, None)]


def test_summary_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(
        summarize(read_tracts(spark, small_dir), ["state"], ["pop2010"])
    )
    assert "ReadSchema: struct<state:string,pop2010:bigint>" in plan
    assert "partial_sum" in plan and plan.count("Exchange") == 1


def test_cleaning_profiles_only_outlier_rows_per_cell(spark):
    # Synthetic columns: (typical value, single outlier in a late row, expected type or None if dropped).
    cases = [
        ("7", "-8", "bigint"),
        ("7", " +8", "bigint"),
        ("7", "7.5", "double"),
        ("7", "9" * 19, "double"),
        ("7", "1,2", "string"),
        ("7", "7\n", "string"),
        ("7", None, None),
        ("7", "999", None),
        ("7.5", "1e3", "double"),
        ("7.5", "1.2.3", "string"),
        ("7.5", "", None),
        ("text", "NA", None),
        ("text", "(X)", None),
    ]
    column_exprs = [
        f"if(id = {2000 + i}, {literal(outlier)}, {literal(typical)}) AS `c.{i}`"
        for i, (typical, outlier, _) in enumerate(cases)
    ]
    df = spark.range(0, 5000, 1, 1).selectExpr(*column_exprs)
    with patch.object(census, "text_census", wraps=census.text_census) as census_spy:
        cleaned = census.clean_text_table(df, ["(X)", "999"], keep=[])
    assert cleaned.dtypes == [
        (f"c.{i}", data_type) for i, (*_, data_type) in enumerate(cases) if data_type
    ]
    assert cleaned.count() == 5000
    assert sum(call.args[0].count() for call in census_spy.call_args_list) < 500
