"""SQL expressions for detecting missing or non-finite values and parsing strings.

These functions take and return SQL strings. Operators apply them to every column of wide tables,
and one parsed expression per column is far cheaper to send to the JVM than a tree of Column calls.
"""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField

from tractwise.functions.schema import literal, quoted

# Strings treated as missing in source data, matching the pandas default NA values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than Spark's casts, which also accept "1d", "0x1p3", "Infinity", "yes" and tabs.
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
BOOLEAN_PATTERN = r"(?i)\A *+(?:true|false) *+\z"

_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}


def nan_as_null(field: StructField) -> str:
    """Replace NaN with null in a column so that both count as missing."""
    name = quoted(field.name)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else name
    )


def is_finite(expr: str) -> str:
    """Check that a number is neither NaN nor infinite. Null input yields null."""
    return f"(abs(double({expr})) < double('Infinity'))"


def is_one_of(expr: str, values: Iterable[str | int]) -> str:
    """Check whether ``expr`` exactly matches one of ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "false"


def is_missing_text(expr: str) -> str:
    """Check whether a string is null or one of ``MISSING_TOKENS``."""
    return f"({expr} IS NULL OR {is_one_of(expr, MISSING_TOKENS)})"


def matches_type_pattern(expr: str, data_type: str) -> str:
    """Check whether a string matches the pattern for ``data_type``, without a range check."""
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"Text can be read as string, {', '.join(_TYPE_PATTERNS)}; not {data_type}"
        )
    return f"({expr} RLIKE {literal(_TYPE_PATTERNS[data_type])})"


def parse_text(expr: str, data_type: str) -> str:
    """Parse a string as ``data_type``, yielding null if it is missing or invalid."""
    if data_type == "string":
        return f"if({is_missing_text(expr)}, NULL, {expr})"
    return f"if({matches_type_pattern(expr, data_type)}, try_cast(trim({expr}) AS {data_type}), NULL)"


def parse_integral_value(expr: str) -> str:
    """Parse a bigint like ``parse_text``, also accepting forms such as "12.0" and "1.2E1"."""
    as_double = parse_text(expr, "double")
    as_decimal = f"try_cast(trim({expr}) AS decimal(38, 18))"
    return f"""coalesce({parse_text(expr, "bigint")}, CASE
        WHEN {as_double} = 0 THEN 0
        WHEN abs({as_double}) BETWEEN 1 AND 1e19
        THEN if({as_decimal} % 1 = 0, try_cast({as_decimal} AS bigint), NULL) END)"""
