"""Grouped sums and means.

Sums and counts are partially aggregated before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tractwise.functions.cells import nan_as_null
from tractwise.functions.schema import columns_except, quoted, require_columns


def _groups(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    key_columns = [quoted(key) for key in keys]
    return df.dropna(subset=key_columns).groupBy(*key_columns)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, the totals of ``sums`` and the unweighted means of ``means`` per group.

    Rows with a missing key are dropped and missing values are ignored. If all values are missing,
    the total is 0 and the mean is null. Also supports streaming DataFrames.
    """
    require_columns(df, [*keys, *sums, *means])
    value_exprs = {name: nan_as_null(df.schema[name]) for name in (*sums, *means)}
    return _groups(df, keys).agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(f"coalesce(sum({value_exprs[name]}), 0) AS {quoted(name)}")
            for name in sums
        ),
        *(F.expr(f"avg({value_exprs[name]}) AS {quoted(name)}") for name in means),
    )


def to_partial_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    means: Sequence[str],
    sign: int = 1,
) -> DataFrame:
    """Convert each row to the partial sums and counts of ``summarize``; ``sign=-1`` retracts it."""
    require_columns(df, [*keys, *sums, *means])
    value_exprs = {name: nan_as_null(df.schema[name]) for name in (*sums, *means)}
    return df.selectExpr(
        *map(quoted, keys),
        f"{sign}L AS n_rows",
        *(
            f"{sign}L * coalesce({value_exprs[name]}, 0) AS {quoted(name + '_sum')}"
            for name in value_exprs
        ),
        *(
            f"if({value_exprs[name]} IS NULL, 0, {sign}L) AS {quoted(name + '_count')}"
            for name in means
        ),
    )


def merge_partial_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum row-level and previously merged partial aggregates into one row per group."""
    value_columns = map(quoted, columns_except(partials, *keys))
    return _groups(partials, keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in value_columns)
    )


def with_summary(
    aggregates: DataFrame, sums: Sequence[str], means: Sequence[str]
) -> DataFrame:
    """Add final totals and means, matching ``summarize``, to merged partial aggregates."""
    return aggregates.selectExpr(
        "*",
        *(f"{quoted(name + '_sum')} AS {quoted(name)}" for name in sums),
        *(
            f"try_divide({quoted(name + '_sum')}, {quoted(name + '_count')}) AS {quoted(name)}"
            for name in means
        ),
    )
