"""Column expressions shared by the text operators, and helpers to avoid column name collisions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.schema import quoted, require_columns

# ASCII whitespace characters, used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

ROW_STRUCT_COLUMN = "_row"


def get_column(df: DataFrame, name: str) -> Column:
    """Return column ``name``, which may contain dots. Raise ``MissingColumnError`` if missing."""
    require_columns(df, [name])
    return F.col(quoted(name))


def text_or_empty(df: DataFrame, name: str) -> Column:
    """Return column ``name`` cast to string, with nulls replaced by empty strings."""
    return F.coalesce(get_column(df, name).cast("string"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ``WHITESPACE`` characters, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of ``text`` to shuffle in place of the full string."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element inside a higher-order function.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def non_conflicting_names(names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not in ``reserved``, ignoring case as Spark does."""
    reserved_lower = {name.lower() for name in reserved}
    return [name for name in names if name.lower() not in reserved_lower]


def unique_column_name(reserved: Sequence[str]) -> str:
    """Return a temporary column name that does not collide with any name in ``reserved``."""
    return non_conflicting_names(
        (f"working_{i}" for i in range(len(reserved) + 1)), reserved
    )[0]


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in one struct to avoid name collisions, and add ``temp_columns``."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        *(c.alias(name) for name, c in temp_columns.items()),
    )


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``nest_columns``, adding or overwriting with ``results``."""
    nested_names = df.schema[ROW_STRUCT_COLUMN].dataType.names
    passthrough = non_conflicting_names(nested_names, results)
    columns = {
        name: F.col(ROW_STRUCT_COLUMN)[name]
        for name in nested_names
        if name in passthrough or name in results
    }
    return df.select(*(c.alias(name) for name, c in (columns | results).items()))
