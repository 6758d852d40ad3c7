"""Drop, rename, select and derive columns. Unknown column names always raise an error."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.cells import nan_as_null
from tractwise.functions.schema import (
    columns_except,
    literal,
    numeric_columns,
    quoted,
    require_columns,
)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    columns = list(columns)
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the named columns."""
    require_columns(df, columns)
    return select_columns(df, columns_except(df, *columns))


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, which allows two columns to swap names."""
    require_columns(df, column_mapping)
    new_names = [column_mapping.get(name, name) for name in df.columns]
    if len({name.lower() for name in new_names}) < len(new_names):
        raise ValueError(f"Renaming would repeat a column name: {', '.join(new_names)}")
    return df.toDF(*new_names)


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the columns with a numeric data type."""
    return select_columns(df, numeric_columns(df))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN values with null."""
    return df.selectExpr(
        *(f"{nan_as_null(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def threshold_label(
    df: DataFrame, column: str, threshold: float, label_col: str
) -> DataFrame:
    """Add ``label_col``: 1 where ``column`` is at least ``threshold``, 0 if lower or missing."""
    require_columns(df, [column])
    value = F.expr(nan_as_null(df.schema[column]))
    return df.withColumn(label_col, F.when(value >= threshold, 1).otherwise(0))


def unpivot_cells(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot all columns except ``key_cols`` into long format with a fixed schema.

    Each row has ``column_name``, ``data_type``, and either ``number_value`` or ``text_value``.
    """
    require_columns(df, key_cols)
    numeric_cols = numeric_columns(df)

    def build_struct_sql(name: str, data_type: str) -> str:
        number, text = (
            (quoted(name), "NULL") if name in numeric_cols else ("NULL", quoted(name))
        )
        metadata_sql = f"{literal(name)}, {literal(data_type)}"
        return f"struct({metadata_sql}, double({number}), string({text}))"

    structs_sql = ", ".join(
        build_struct_sql(*column) for column in df.drop(*key_cols).dtypes
    )
    fields_ddl = "column_name: string, data_type: string, number_value: double, text_value: string"
    return df.selectExpr(
        *map(quoted, key_cols),
        f"inline(CAST(array({structs_sql}) AS array<struct<{fields_ddl}>>))",
    )


def stack_cells(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot ``columns`` into one row per ``cell``, with its column index as ``position``.

    Aggregating by position keeps the generated code small regardless of table width. An extra null
    row per column, flagged as ``padding``, keeps every column in the result for empty input.
    """
    values_sql = ", ".join(f"{data_type}({quoted(name)})" for name in columns)
    arrays_df = df.selectExpr(f"array({values_sql}) AS cells", "false AS padding")
    padding_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat({data_type}(NULL), {len(columns)}) AS cells", "true AS padding"
    )
    padded = arrays_df.union(padding_df)
    # With plain posexplode, Spark would evaluate each array a second time to check if it is empty.
    stacked = padded.selectExpr(
        "* EXCEPT (cells)", "posexplode_outer(cells) AS (position, cell)"
    )
    return stacked.filter("position IS NOT NULL")
