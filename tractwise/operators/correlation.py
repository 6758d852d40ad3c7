"""Pairwise Pearson correlations over the rows where both values are finite.

Undefined correlations (fewer than two rows, or a constant column) are null. Correlations are
computed in a single pass, and only central moments are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.schema import numeric_columns, quoted, require_columns
from tractwise.operators.ranking import rank_report
from tractwise.operators.reduction import reduce_batches
from tractwise.runtime import create_literal_df

# Round correlations before ranking so that floating-point summation order cannot change a rank.
RANK_DECIMALS = 9

_MIN_VARIANCE_RATIO = 1e-3


class _PairMoments(NamedTuple):
    """Pairwise moment matrices: entry (a, b) describes column a over rows where a and b are finite.

    Each mean is stored as an observed ``origin`` plus an ``offset``. This preserves precision for
    values far from zero and makes ``squares`` exactly 0 for a constant column.
    """

    n: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> "_PairMoments":
        return cls(*np.zeros((5, num_columns, num_columns)))

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_PairMoments":
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        moments = cls._about_first_values(values)
        # A column's first value may be far from its values in the pairwise-complete rows, causing
        # catastrophic cancellation. Recompute such pairs using only their complete rows.
        is_unstable = (
            moments.squares < _MIN_VARIANCE_RATIO * moments.n * moments.offset**2
        )
        for a, b in zip(*np.nonzero(np.triu(is_unstable | is_unstable.T, k=1))):
            pair = values[[a, b]]
            recomputed = cls._about_first_values(pair[:, np.isfinite(pair).all(axis=0)])
            for matrix, pair_matrix in zip(moments, recomputed):
                matrix[a, b], matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
        return moments

    @classmethod
    def with_last(cls, batch: pa.RecordBatch) -> "_PairMoments":
        """Compute stacked 2x2 moments for each feature paired with the target (the last column)."""
        *features, target = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        pairs = np.array([(values, target) for values in features]).reshape(
            -1, 2, len(target)
        )
        both_finite = np.isfinite(pairs).all(axis=1, keepdims=True)
        return cls._about_first_values(np.where(both_finite, pairs, np.nan))

    @classmethod
    def _about_first_values(cls, values: np.ndarray) -> "_PairMoments":
        is_finite = np.isfinite(values)
        origin = np.take_along_axis(
            values, is_finite.argmax(axis=-1, keepdims=True), axis=-1
        )
        origin[~np.isfinite(origin)] = 0
        shifted = np.where(is_finite, values - origin, 0)
        mask = is_finite.astype(np.float64)
        n, sums = mask @ mask.mT, shifted @ mask.mT
        offset = sums / np.maximum(n, 1)
        squares = np.square(shifted) @ mask.mT - sums * offset
        products = shifted @ shifted.mT - sums * offset.mT
        return cls(n, np.tile(origin, values.shape[-2]), offset, squares, products)

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        """Merge moments element-wise using the update of Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        other_weight = other.n / np.maximum(n, 1)
        origin = np.where(self.n > 0, self.origin, other.origin)
        delta = (other.origin - origin) + (other.offset - self.offset)
        weighted_delta = delta * self.n * other_weight
        return _PairMoments(
            n,
            origin,
            self.offset + delta * other_weight,
            self.squares + other.squares + weighted_delta * delta,
            self.products + other.products + weighted_delta * delta.mT,
        )

    def correlations(self) -> np.ndarray:
        norms = np.sqrt(np.where(self.squares > 0, self.squares, np.nan))
        r = np.clip((self.products + self.products.mT) / 2 / (norms * norms.mT), -1, 1)
        return np.where(np.eye(r.shape[-1]), np.sign(r), r)


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``n`` and ``r`` per ordered pair of numeric columns.

    The input should be stored or checkpointed, as its partitions are counted before it is read.
    """
    columns = numeric_columns(df)
    if not columns:
        raise ValueError("The table has no numeric column to correlate")
    moments = reduce_batches(
        _as_doubles(df, columns), _PairMoments.of, _PairMoments.merge
    )
    moments = moments or _PairMoments.empty(len(columns))
    r = moments.correlations()
    rows = [
        (
            columns[a],
            columns[b],
            int(moments.n[a, b]),
            None if np.isnan(r[a, b]) else r[a, b],
        )
        for a, b in np.ndindex(r.shape)
    ]
    schema = "feature_a string, feature_b string, n bigint, r double"
    return create_literal_df(df.sparkSession, rows, schema)


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )


def _moment_table(
    spark: SparkSession, features: Sequence[str], moments: _PairMoments
) -> DataFrame:
    stacked_moments = np.stack(moments, axis=1)
    rows = [
        (
            name,
            int(moments.n[i, 0, 1]),
            None if np.isnan(r) else r,
            stacked_moments[i].ravel(),
        )
        for i, (name, r) in enumerate(zip(features, moments.correlations()[:, 0, 1]))
    ]
    return create_literal_df(
        spark, rows, "feature string, n bigint, r double, moments array<double>"
    )


def target_moments(
    df: DataFrame, target_col: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``r`` and ``moments`` for each numeric ``feature`` against the target."""
    require_columns(df, [target_col, *exclude])
    if target_col not in numeric_columns(df):
        raise ValueError(f"The target {target_col} is not numeric")
    features = [name for name in numeric_columns(df) if name not in exclude]
    doubles_df = _as_doubles(df, [*features, target_col])
    moments = reduce_batches(
        doubles_df, _PairMoments.with_last, _PairMoments.merge, stored=False
    )
    empty_moments = _PairMoments(
        *np.zeros((len(_PairMoments._fields), len(features), 2, 2))
    )
    return _moment_table(df.sparkSession, features, moments or empty_moments)


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``target_moments`` results that have the same features."""
    moment_maps = [
        dict(df.select("feature", "moments").collect()) for df in (left, right)
    ]
    features = list(moment_maps[1])
    shape = (len(features), len(_PairMoments._fields), 2, 2)
    left_moments, right_moments = (
        _PairMoments(
            *np.reshape([moment_map[name] for name in features], shape).swapaxes(0, 1)
        )
        for moment_map in moment_maps
    )
    return _moment_table(left.sparkSession, features, left_moments.merge(right_moments))


def target_correlations(
    df: DataFrame, target_col: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return ``feature``, ``n`` and ``r`` against the target per non-excluded numeric column."""
    return target_moments(df, target_col, exclude).select("feature", "n", "r")


def rank_signed(correlations: DataFrame) -> DataFrame:
    """Rank features by descending ``r``, with nulls last and ties broken by name."""
    return rank_report(
        correlations, [F.round("r", RANK_DECIMALS).desc_nulls_last(), "feature"]
    )


def rank_by_magnitude(correlations: DataFrame) -> DataFrame:
    """Rank features by descending absolute ``r``, dropping nulls and breaking ties by name."""
    abs_r = F.round(F.abs("r"), RANK_DECIMALS)
    return rank_report(correlations.filter("r IS NOT NULL"), [abs_r.desc(), "feature"])
