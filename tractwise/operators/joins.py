"""Equi-joins that handle column name collisions and skewed join keys.

A side measured to be small enough is broadcast. Otherwise hot keys are salted: their rows are split
across several tasks, and the matching rows from the other side are replicated to each task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from tractwise.functions.schema import (
    columns_except,
    numeric_columns,
    quoted,
    require_columns,
)
from tractwise.operators.broadcasting import fits_broadcast
from tractwise.operators.columns import rename_columns
from tractwise.runtime import materialize, get_shuffle_partitions

# Target rows per salt value. Salts per hot key are capped at a multiple of the shuffle partitions.
ROWS_PER_SALT = 25_000
_SALTS_PER_PARTITION = 16

# Multiplier on rows per salt when the hot key table is itself too large to broadcast.
_COARSENING_FACTOR = 32

# Hash at most this many numeric columns into the salt, so that the others can still be pruned.
_NUM_SALT_COLUMNS = 2

# Hot keys are detected from a sample with this many rows per salt value. The join uses all rows.
_SAMPLED_ROWS_PER_SALT = 100

_SALTS = ("_left_salt", "_right_salt")


class LookupTable:
    """A lookup table with few rows per key that supports joins from arbitrarily skewed data.

    It is sized once and re-read for each join, so checkpoint it if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, on: str, rows_per_salt: int = ROWS_PER_SALT):
        require_columns(table, [on], "The lookup table")
        self._table = table
        self._on = on
        self._rows_per_salt = rows_per_salt
        self.is_small = fits_broadcast(table)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows``, as the left side, to this table."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {how} join")
        if self.is_small:
            return rows.join(F.broadcast(self._table), self._on, how)
        # Use a distinct name: in a hot key lookup, the rows may already have the parent's salt.
        salt_col = f"_salt_per_{self._rows_per_salt}"
        salted_dfs = _salt(rows, self._table, self._on, salt_col, self._rows_per_salt)
        return _join_salted(*salted_dfs, self._on, how, [salt_col])

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose join key exists in this table (left semi join)."""
        return self.join(rows, "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table, on, rows_per_salt).join(rows, how)


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    rows_per_salt: int | None = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join two DataFrames, adding ``suffixes`` to non-key columns present on both sides.

    Null keys never match. Skew is handled on both sides; if keys are known to be unique, pass
    ``rows_per_salt=None`` to skip hot key detection.
    """
    require_columns(left, [on], "The left table")
    require_columns(right, [on], "The right table")

    def add_suffix(df: DataFrame, other_df: DataFrame, suffix: str) -> DataFrame:
        other_cols = {name.lower() for name in columns_except(other_df, on)}
        column_mapping = {
            name: name + suffix for name in df.columns if name.lower() in other_cols
        }
        return rename_columns(df, column_mapping) if column_mapping else df

    left, right = add_suffix(left, right, suffixes[0]), add_suffix(
        right, left, suffixes[1]
    )
    if rows_per_salt is not None:
        left, right = _salt(left, right, on, _SALTS[0], rows_per_salt)
        right, left = _salt(right, left, on, _SALTS[1], rows_per_salt)
    return _join_salted(left, right, on, "inner", _SALTS)


def join_all(
    tables: Sequence[DataFrame], on: str, rows_per_salt: int | None = ROWS_PER_SALT
) -> DataFrame:
    """Inner-join several tables on one key, from left to right."""
    return reduce(
        lambda acc, df: inner_join(acc, df, on, rows_per_salt=rows_per_salt), tables
    )


def salted_cogroup(
    rows: DataFrame,
    partners: DataFrame,
    on: str,
    rows_per_salt: int,
    row_id: str = "name",
    size: Column | int = 1,
) -> PandasCogroupedOps:
    """Cogroup by ``on`` and ``_salt`` into groups of about ``rows_per_salt`` rows.

    ``rows`` are salted by ``row_id``, and ``partners`` are replicated to every salt of their key.
    Counting ``rows`` takes an extra pass, in which a packed row counts as ``size`` rows.
    """
    spark, key = rows.sparkSession, quoted(on)
    counts = rows.groupBy(key).agg(
        F.ceil(F.sum(F.lit(size)) / rows_per_salt).alias("_groups")
    )
    counts_lookup = LookupTable(materialize(counts), on, rows_per_salt)
    # There are few groups and each is expensive, so use several tasks per core to balance the load.
    num_partitions = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )

    def salt_and_group(df: DataFrame, salt_sql: str) -> GroupedData:
        salted_df = (
            counts_lookup.join(df).withColumn("_salt", F.expr(salt_sql)).drop("_groups")
        )
        return salted_df.repartition(num_partitions, key, "_salt").groupBy(key, "_salt")

    grouped_rows = salt_and_group(rows, f"pmod(xxhash64({quoted(row_id)}), _groups)")
    return grouped_rows.cogroup(
        salt_and_group(partners, "explode(sequence(0L, _groups - 1))")
    )


def _find_hot_keys(
    rows: DataFrame, on: str, count_col: str, rows_per_salt: int
) -> LookupTable | None:
    """Return the keys that need multiple salts, if any, with their salt count in ``count_col``."""
    sampled_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_keys = materialize(
        rows.select(quoted(on))
        .sample(fraction=sampled_per_salt / rows_per_salt, seed=0)
        .groupBy(quoted(on))
        .agg(
            F.expr(
                f"int(least(ceil(count(*) / {sampled_per_salt}), {max_salts})) AS {count_col}"
            )
        )
        .filter(f"{count_col} > 1")
    )
    return (
        None
        if hot_keys.isEmpty()
        else LookupTable(hot_keys, on, rows_per_salt * _COARSENING_FACTOR)
    )


def _salt(
    rows: DataFrame, partners: DataFrame, on: str, salt_col: str, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate matching ``partners`` across all salt values."""
    count_col = f"{salt_col}_values"
    hot_keys = _find_hot_keys(rows, on, count_col, rows_per_salt)
    if hot_keys is None:
        return rows, partners
    hash_cols = [name for name in numeric_columns(rows) if name != on][
        :_NUM_SALT_COLUMNS
    ]
    # The input partition ID helps spread identical rows and is stable across task retries.
    hashed_df = rows.withColumn(
        salt_col, F.hash(F.spark_partition_id(), *map(quoted, hash_cols))
    )
    salt_sql = f"if({quoted(on)} IS NULL, {salt_col}, coalesce(pmod({salt_col}, {count_col}), 0))"
    explode_sql = f"explode(sequence(0, coalesce({count_col}, 1) - 1))"
    return (
        hot_keys.join(hashed_df, "left")
        .withColumn(salt_col, F.expr(salt_sql))
        .drop(count_col),
        hot_keys.join(partners, "left")
        .withColumn(salt_col, F.expr(explode_sql))
        .drop(count_col),
    )


def _join_salted(
    left: DataFrame, right: DataFrame, on: str, how: str, salt_cols: Sequence[str]
) -> DataFrame:
    salt_cols = [name for name in salt_cols if name in left.columns]
    return left.join(right, [on, *salt_cols], how).drop(*salt_cols)
