"""Platt scaling: fit a sigmoid that maps raw margins to probabilities (Platt, 1999).

A fit scans the data once rather than once per Newton step. Spark aggregates the margins of each
group and class into narrow bins, and each bin enters the loss as two points matching its mean and
variance. The approximation error is cubic in the bin width. If a group's bins are too coarse for
its fitted sigmoid, the group is rebinned at the scale of that sigmoid.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractwise.models.base import ConvergenceError
from tractwise.operators.joins import lookup_join
from tractwise.operators.roc import filter_valid_scores
from tractwise.runtime import materialize, ship_package

# Bins are 1/2048 of a unit wide at the centre and widen outwards, giving under 38,000 per class.
_BIN_EXPR = "floor(2048 * sign(score - _centre) * log1p(least(abs(score - _centre) / _unit, 1e4)))"

# A fit is accepted if its binning error bound is below this fraction of its curvature.
_MAX_BINNING_ERROR = 1e-5
_MAX_BINNINGS = 8

_MAX_STEPS = 200
_TOLERANCE = 1e-14

_FIT_SCHEMA = "n bigint, slope double, intercept double, log_loss double"
_NEXT_BINS_SCHEMA = "_settled boolean, _centre double, _unit double"


class _Bins(NamedTuple):
    """Class label, row count and margin statistics for each bin of one group."""

    label: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def fit_sigmoids(
    scored_df: DataFrame, by: Sequence[str] = (), margin: str = "margin"
) -> DataFrame:
    """Fit a sigmoid per group and return its ``n``, ``slope``, ``intercept`` and ``log_loss``.

    The probability of class 1 is 1 / (1 + exp(-(slope * margin + intercept))). Targets are smoothed
    away from 0 and 1, which keeps the fit finite even if the classes are perfectly separable.
    Groups with only one class or only one distinct margin are omitted from the result.
    """
    valid_df = filter_valid_scores(scored_df, margin).select(*by, "label", "score")
    group_key = F.to_json(F.struct(*by)).alias("_group")
    fits_df = _bin_and_fit(valid_df.selectExpr("*", "0D AS _centre", "1D AS _unit"), by)
    converged_dfs = []
    while not (
        rebin_df := fits_df.filter("NOT _settled").select(group_key, "_centre", "_unit")
    ).isEmpty():
        if len(converged_dfs) == _MAX_BINNINGS:
            raise ConvergenceError(
                f"Calibration had not settled after {_MAX_BINNINGS} passes"
            )
        converged_dfs.append(fits_df.filter("_settled"))
        fits_df = _bin_and_fit(
            lookup_join(valid_df.select("*", group_key), rebin_df, "_group"), by
        )
    return reduce(DataFrame.union, converged_dfs, fits_df).drop(
        "_settled", "_centre", "_unit"
    )


def _bin_and_fit(df: DataFrame, by: Sequence[str]) -> DataFrame:
    schema = StructType(
        [
            *df.select(*by).schema,
            *StructType.fromDDL(f"{_FIT_SCHEMA}, {_NEXT_BINS_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in by}
        fit = _fit_binned_sigmoid(
            _Bins(*(column.to_numpy() for column in group["_bin"].flatten()))
        )
        return pa.Table.from_pylist([key | fit] if fit else [], arrow_schema)

    stats_expr = (
        "label, count(*), avg(score), stddev_pop(score), min(score), max(score)"
    )
    ship_package(df.sparkSession)
    return materialize(
        df.groupBy(*by, "label", F.expr(_BIN_EXPR).alias("_number"))
        .agg(F.expr(f"struct({stats_expr}) AS _bin"))
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )


def _fit_binned_sigmoid(bins: _Bins) -> dict | None:
    """Fit one group and return its result row, including the centre and unit for rebinning."""
    positives, negatives = (int(bins.n[bins.label == label].sum()) for label in (1, 0))
    if not (positives and negatives and bins.lowest.min() < bins.highest.max()):
        return None
    bin_weights = bins.n / bins.n.sum()
    target = np.where(
        bins.label == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    origin = np.median(bins.mean)
    x = np.concatenate([bins.mean - origin + sign * bins.deviation for sign in (-1, 1)])
    point_weights = np.tile(bin_weights / 2, 2)
    slope, offset, loss = _fit_newton(x, point_weights, np.tile(target, 2))

    # Weight by curvature, since the fit depends on margins where the sigmoid is not saturated.
    curvature = point_weights * _logistic(slope * x + offset)[1]
    centre = np.average(x, weights=curvature)
    margin_std = math.sqrt(np.average((x - centre) ** 2, weights=curvature))
    scaled_slope = abs(slope) * margin_std
    error = bin_weights @ _error_bound(
        slope * (np.stack([bins.lowest, bins.highest]) - origin) + offset
    )
    return {
        "n": positives + negatives,
        "slope": slope,
        "intercept": offset - slope * origin,
        "log_loss": loss,
        "_settled": not error
        > _MAX_BINNING_ERROR * curvature.sum() * min(1, scaled_slope**2),
        "_centre": origin + centre,
        "_unit": margin_std / max(1, scaled_slope),
    }


def _error_bound(endpoint_log_odds: np.ndarray) -> np.ndarray:
    """Bound the error of each bin's two-point loss approximation from its endpoint log-odds."""
    low, high = np.sort(endpoint_log_odds, axis=0)
    return (high - low) ** 3 * np.exp(-np.abs(np.clip(0, low, high)))


def _logistic(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sigmoid and its derivative without overflow."""
    tail = np.exp(-np.minimum(np.abs(log_odds), 600))
    return np.where(log_odds > 0, 1, tail) / (1 + tail), tail / (1 + tail) ** 2


def _fit_newton(
    x: np.ndarray, weights: np.ndarray, target: np.ndarray
) -> tuple[float, float, float]:
    """Minimise weighted cross-entropy by Newton's method and return slope, intercept and loss."""

    def compute_loss(params: np.ndarray) -> float:
        log_odds = params[0] * x + params[1]
        return weights @ (np.logaddexp(0, log_odds) - target * log_odds)

    prior = weights @ target
    params = np.array([0.0, math.log(prior / (1 - prior))])
    for _ in range(_MAX_STEPS):
        probability, derivative = _logistic(params[0] * x + params[1])
        residual = weights * (probability - target)
        curvature = weights * derivative
        # Centring on the weighted mean margin makes the Hessian diagonal.
        centre = np.average(x, weights=curvature)
        gradient = np.array([residual @ (x - centre), residual.sum()])
        step = -gradient / np.maximum(
            [curvature @ (x - centre) ** 2, curvature.sum()], math.ulp(0)
        )
        expected_decrease = -gradient @ step
        step[1] -= centre * step[0]
        max_loss = compute_loss(params) + _TOLERANCE
        while compute_loss(params + step) > max_loss and np.isfinite(step).all():
            step /= 2
        params += step
        if not expected_decrease > _TOLERANCE * curvature.sum():
            break
    return *params.tolist(), float(compute_loss(params))
