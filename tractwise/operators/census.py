"""Column profiling and schema inference: find complete columns and infer types from strings.

Each profile takes one aggregation pass over all rows and columns and returns one row per column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.cells import (
    is_missing_text,
    is_one_of,
    nan_as_null,
    parse_text,
    matches_type_pattern,
)
from tractwise.functions.schema import (
    columns_except,
    literal,
    literal_array,
    quoted,
    require_columns,
    text_columns,
)
from tractwise.operators.columns import select_columns, stack_cells

# Every string value has exactly one kind; ``text_census`` counts each as ``n_<kind>``.
CELL_KINDS = ("missing", "marked", "whole", "decimal", "other")

# Types from narrowest to widest, and patterns for common formats sure to fit each numeric type.
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")
_NUMERIC_PATTERNS = {"bigint": r"-?+[0-9]{1,18}+", "double": r"-?+[0-9]++\.?+[0-9]*+"}
_INFERENCE_SAMPLE_ROWS = 200


def profile_missing_values(df: DataFrame, markers: Sequence[str] = ()) -> DataFrame:
    """Return ``column_name``, ``column_no``, ``n_missing`` and ``n_marked`` per typed column.

    A value is missing if it is null or NaN, and marked if it is a string in ``markers``.
    """
    string_cols = text_columns(df) if markers else []
    entries = []
    for column_no, field in enumerate(df.schema, start=1):
        is_marked = is_one_of(quoted(field.name), markers)
        entries.append(
            f"""struct({literal(field.name)} AS column_name, {column_no} AS column_no,
                count(*) - count({nan_as_null(field)}) AS n_missing,
                {f"count_if({is_marked})" if field.name in string_cols else "0L"} AS n_marked)"""
        )
    return df.selectExpr(f"array({', '.join(entries)}) AS entries").select(
        F.inline("entries")
    )


def flag_columns_to_keep(
    df: DataFrame, gaps: bool = True, markers: Sequence[str] = ()
) -> DataFrame:
    """Return the output of ``profile_missing_values`` with a ``kept`` flag.

    A column is kept if it has no marker values and, when ``gaps`` is true, no missing values.
    """
    keep_condition = is_complete() if gaps else F.expr("n_marked = 0")
    return profile_missing_values(df, markers).withColumn("kept", keep_condition)


def drop_rejected_columns(
    df: DataFrame, flags_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop the columns rejected by ``flag_columns_to_keep``, except those in ``keep``."""
    require_columns(df, keep)
    rejected_cols = {row.column_name for row in flags_df.filter("NOT kept").collect()}
    return select_columns(df, columns_except(df, *rejected_cols.difference(keep)))


def prune_columns(
    df: DataFrame,
    gaps: bool = True,
    markers: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop columns with marker values or (if ``gaps``) missing values, except those in ``keep``."""
    return drop_rejected_columns(df, flag_columns_to_keep(df, gaps, markers), keep)


def text_census(df: DataFrame, markers: Sequence[str] = ()) -> DataFrame:
    """Profile an all-string DataFrame: ``column_name`` and a count for each of ``CELL_KINDS``.

    Integers that fit in 64 bits count as ``whole``; all other numbers count as ``decimal``.
    """
    fits_bigint = "octet_length(cell) < 19 OR try_cast(cell AS bigint) IS NOT NULL"
    conditions = {
        "missing": is_missing_text("cell"),
        "marked": is_one_of("cell", markers),
        "whole": f"NOT contains(cell, '.') AND {matches_type_pattern('cell', 'bigint')} AND ({fits_bigint})",
        "decimal": matches_type_pattern("cell", "double"),
        "other": "true",
    }
    when_clauses = " ".join(
        f"WHEN {conditions[kind]} THEN {idx}" for idx, kind in enumerate(CELL_KINDS)
    )
    counts = [
        F.expr(f"count_if(kind = {idx}) AS n_{kind}")
        for idx, kind in enumerate(CELL_KINDS)
    ]
    names = f"CAST({literal_array(df.columns)} AS array<string>)"
    return (
        stack_cells(df, df.columns, "string")
        .selectExpr("position", f"CASE WHEN padding THEN -1 {when_clauses} END AS kind")
        .groupBy("position")
        .agg(*counts)
        .selectExpr(f"{names}[position] AS column_name", "* EXCEPT (position)")
    )


def merge_column_stats(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two ``text_census`` profiles by summing their counts per column."""
    totals = [F.expr(f"sum(n_{kind}) AS n_{kind}") for kind in CELL_KINDS]
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*totals)
    )


def narrowest_type() -> Column:
    """Return the narrowest type for all non-missing values, as a column over ``text_census``."""
    return F.expr("""CASE WHEN n_other + n_marked > 0 THEN 'string'
                WHEN n_decimal > 0 OR (n_whole = 0 AND n_missing > 0) THEN 'double'
                ELSE 'bigint' END""")


def is_complete() -> Column:
    """Return a predicate on either profile that matches columns with no missing or marker values."""
    return F.expr("n_missing + n_marked = 0")


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each column in an all-string DataFrame."""
    return dict(text_census(df).select("column_name", narrowest_type()).collect())


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the string columns named in ``types``. Missing and invalid values become null."""
    require_columns(df, types)
    return df.selectExpr(
        *(
            (
                f"{parse_text(quoted(name), types[name])} AS {quoted(name)}"
                if name in types
                else quoted(name)
            )
            for name in df.columns
        )
    )


def with_inferred_types(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast an all-string DataFrame to inferred types, converting missing values to null.

    Columns in ``exclude`` are left unchanged.
    """
    return cast_columns(df, infer_types(df.drop(*exclude)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types`` already validated by profiling. Faster than ``parse_columns``."""

    def build_cast_expr(name: str) -> str:
        column = quoted(name)
        return f"if({is_missing_text(column)}, NULL, try_cast({column} AS {types[name]})) AS {column}"

    return df.selectExpr(
        *(build_cast_expr(n) if n in types else quoted(n) for n in df.columns)
    )


def _infer_complete_column_types(
    df: DataFrame, markers: Sequence[str]
) -> dict[str, str]:
    """Infer types over all rows for the columns with no missing or marker values.

    Additional rows can only exclude a column or widen its type. Types are therefore inferred from
    a small sample and checked against every row; only rows that may not fit are fully profiled.
    """

    def infer_from(subset_df: DataFrame) -> dict[str, str]:
        profile_df = text_census(subset_df, markers).filter(is_complete())
        return dict(profile_df.select("column_name", narrowest_type()).collect())

    if not (sample_types := infer_from(df.limit(_INFERENCE_SAMPLE_ROWS))):
        return {}
    mismatch_types = infer_from(
        select_columns(df, sample_types).filter(
            f"NOT {_row_fits_types_sql(sample_types, markers)}"
        )
    )
    return {
        name: max(
            sample_types[name], mismatch_types[name], key=_TYPE_WIDENING_ORDER.index
        )
        for name in mismatch_types
    }


def _row_fits_types_sql(types: Mapping[str, str], markers: Sequence[str]) -> str:
    """Build a SQL predicate that holds only if no value is missing, marked or needs a wider type."""
    conditions = [
        f"NOT {is_one_of(f'string({quoted(name)})', markers)}" for name in types
    ]
    for data_type in dict.fromkeys(types.values()):
        columns = [
            f"string({quoted(name)})" for name in types if types[name] == data_type
        ]
        if data_type == "string":
            conditions += [f"NOT {is_missing_text(column)}" for column in columns]
            continue
        # An embedded comma adds a field and a null makes the concat null, so neither can match.
        concat_args = ", ".join(f"{column}, ','" for column in columns)
        pattern = rf"\A(?:{_NUMERIC_PATTERNS[data_type]},){{{len(columns)}}}+\z"
        conditions.append(f"concat({concat_args}) RLIKE {literal(pattern)}")
    # Unlike chained ANDs, least() keeps the expression depth constant as the column count grows.
    return f"least(true, {', '.join(f'({condition}) IS TRUE' for condition in conditions)})"


def clean_text_table(
    df: DataFrame, markers: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Drop string columns with missing or marker values and cast the rest to inferred types.

    Columns in ``keep`` are left unchanged.
    """
    require_columns(df, keep)
    types = _infer_complete_column_types(df.drop(*keep), markers)
    types |= {name: data_type for name, data_type in df.dtypes if name in keep}
    output_cols = [name for name in df.columns if name in types]
    return df.selectExpr(
        *(
            f"try_cast({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in output_cols
        )
    )
