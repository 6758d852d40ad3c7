"""Schema inspection and SQL quoting helpers that handle special characters in column names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

Constant = str | bool | int | float | None


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so it can safely contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def literal_array(values: Iterable[Constant]) -> str:
    """Format ``values`` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The table"
) -> None:
    """Raise ``MissingColumnError`` if any of ``names`` is missing from ``df``."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnError(
            f"{table} lacks the column(s) {', '.join(missing)}; it has {', '.join(available)}"
        )


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return all column names except ``names``, in schema order."""
    return [name for name in df.columns if name not in names]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return numeric column names in schema order, excluding booleans and numeric strings."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return string column names in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
