"""Row-level validation against named rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.schema import quoted, require_columns
from tractwise.operators.columns import select_columns
from tractwise.operators.joins import lookup_join
from tractwise.runtime import materialize

REPEATED_KEY = "repeated_key"


def check_rows(
    df: DataFrame, failure_conditions: Mapping[str, Column], key: str
) -> DataFrame:
    """Add ``failed_rules``, the names of the ``failure_conditions`` that each row matches.

    All rows with a duplicate ``key`` also fail ``REPEATED_KEY``.
    """
    require_columns(df, [key])
    # Aggregate and join back, since a window would send all rows of a skewed key to one task.
    duplicate_keys = (
        df.groupBy(quoted(key))
        .agg(F.expr("count(*) > 1 AS _repeated"))
        .filter("_repeated")
    )
    rules = {**failure_conditions, REPEATED_KEY: F.col("_repeated")}
    # Concatenate arrays because, unlike array_compact, concat supports code generation.
    empty_array = F.array().cast("array<string>")
    rule_results = [
        F.when(condition, F.lit([rule])).otherwise(empty_array)
        for rule, condition in rules.items()
    ]
    failed_rules = F.concat(*rule_results)
    checked = lookup_join(df, materialize(duplicate_keys), key, "left").withColumn(
        "failed_rules", failed_rules
    )
    return select_columns(checked, [*df.columns, "failed_rules"])


def failure_counts(checked: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return one row per ``rule`` with ``n_checked`` and ``n_failed``, even for empty input."""
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("n_checked"),
            F.count_if(F.array_contains("failed_rules", rule)).alias("n_failed"),
        )
        for rule in rules
    ]
    return checked.select(F.array(*rule_counts).alias("entries")).select(
        F.inline("entries")
    )
