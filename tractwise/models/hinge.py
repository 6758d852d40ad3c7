"""Train many support-vector machines in a few shared passes over the data.

A hyperparameter search with calibration needs dozens of fits, and MLlib's ``LinearSVC`` scans the
data about a hundred times for each. The kernel feature space is low-dimensional, so Newton's method
is affordable (Chapelle, 2007) and takes about ten passes. In each pass, tasks compute partial sums
of the loss, gradient and Hessian for all unconverged fits, and Spark aggregates them. Kernel
coordinates are constant across passes, so they are cached when no larger than the input features.

The hinge loss max(0, u) is smoothed to (u + sqrt(u^2 + width^2)) / 2. The smoothing width shrinks
with each pass until it is small relative to the standard deviation of the margins.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.functions.arrays import as_matrix, as_vectors, iter_row_slices
from tractwise.models.base import (
    ConvergenceError,
    checkpoint_training_data,
    num_training_partitions,
)
from tractwise.models.kernels import KernelMap
from tractwise.operators import reduction
from tractwise.operators.splits import uniform_hash

# The warm-start sample is made large enough to hold about this many rows of each class.
_WARM_UP_ROWS_PER_CLASS = 500

_MAX_CACHED_VALUES = 1 << 17

_MAX_PASSES = 200
_SHRINK_FACTOR = 0.4
_FINAL_WIDTH = 0.05
_MIN_SMOOTHING_WIDTH = 1e-4

# Convergence requires the expected relative decrease in the objective to be below both this
# tolerance and 1% of the smoothing width.
_TOLERANCE = 5e-5

# How strongly the Hessian estimate assumes that a row stays on its previous side of the hinge:
# while the smoothing width is shrinking (early), and afterwards (late).
_EARLY_BOUNDARY_FRACTION = 0.98
_LATE_BOUNDARY_FRACTION = 0.998

# Line search fractions of the last step, evaluated together so that a bad step costs one pass.
_STEP_SIZES = np.append(0.5 ** np.arange(12), 0.0)


class Problem(NamedTuple):
    """One SVM fit: minimise |w|^2 / 2 + c * sum(hinge) over rows outside the ``held_out`` folds.

    If ``warm_up_rows`` is set, warm-start from the solution for a sample of about that size.
    """

    kernel_map: KernelMap
    c: float
    held_out: frozenset[int]
    warm_up_rows: int | None = None


class _PartialSums(NamedTuple):
    step_losses: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    margin_moments: np.ndarray


def _smooth_hinge(slack: np.ndarray, width: float, counts: np.ndarray) -> np.ndarray:
    doubled_loss = _smoothed_abs(slack, width)
    doubled_loss += slack
    return doubled_loss @ counts / 2


def _smoothed_abs(slack: np.ndarray, width: float) -> np.ndarray:
    squares = np.square(slack)
    squares += width**2
    return np.sqrt(squares, out=squares)


@dataclass
class _SolverState:
    """Solver state for one fit. The last weight is the intercept, which is not penalised."""

    problem: Problem
    weights: np.ndarray
    previous: np.ndarray | None = None
    width: float = 1.0
    previous_width: float = 1.0
    on_trial: bool = False
    done: bool = False

    def sums(
        self, coordinates: np.ndarray, signs: np.ndarray, counts: np.ndarray
    ) -> _PartialSums:
        """Compute partial sums for rows weighted by ``counts``, with +/-1 labels in ``signs``."""
        margins = coordinates @ self.weights
        slack = prev_slack = 1 - signs * margins
        prev_smooth_sign = 0.0
        if self.previous is not None:
            prev_slack = 1 - signs * (coordinates @ self.previous)
            boundary_fraction = (
                _EARLY_BOUNDARY_FRACTION
                if self.width < self.previous_width
                else _LATE_BOUNDARY_FRACTION
            )
            prev_smooth_sign = (
                boundary_fraction
                * prev_slack
                / _smoothed_abs(prev_slack, self.previous_width)
            )
        abs_slack = _smoothed_abs(slack, self.width)
        smooth_sign = slack / abs_slack
        weighted = (
            coordinates
            * np.sqrt(counts * (1 - smooth_sign * prev_smooth_sign) / (2 * abs_slack))[
                :, None
            ]
        )
        line_search_slack = prev_slack + _STEP_SIZES[:, None] * (slack - prev_slack)
        return _PartialSums(
            _smooth_hinge(line_search_slack, self.previous_width, counts),
            _smooth_hinge(slack, self.width, counts),
            -(counts * signs * (1 + smooth_sign) / 2) @ coordinates,
            weighted.T @ weighted,
            np.array([counts.sum(), counts @ margins, counts @ margins**2]),
        )

    def advance(self, sums: _PartialSums) -> None:
        """Take a Newton step, or backtrack if the previous step increased the objective."""
        if self.on_trial and self._shorten_step(sums.step_losses):
            return
        c = self.problem.c
        penalty = np.append(np.ones(len(self.weights) - 1), 0.0)
        gradient = penalty * self.weights + c * sums.gradient
        hessian = c * sums.curvature
        hessian += np.diag(penalty + 1e-12 * hessian.diagonal())
        step = -np.linalg.solve(hessian, gradient)

        count, total, sum_squares = sums.margin_moments
        margin_std = math.sqrt(max(0.0, sum_squares / count - (total / count) ** 2))
        final_width = max(_MIN_SMOOTHING_WIDTH, _FINAL_WIDTH * min(1.0, margin_std))
        objective = penalty @ self.weights**2 / 2 + c * sums.loss
        converged = -gradient @ step / 2 < min(_TOLERANCE, self.width / 100) * objective
        self.done = converged and self.width <= 1.5 * final_width

        self.previous, self.weights = self.weights, self.weights + step
        self.previous_width = self.width
        self.width = min(self.width, max(final_width, self.width * _SHRINK_FACTOR))
        self.on_trial = True

    def _shorten_step(self, losses: np.ndarray) -> bool:
        candidates = self.previous + _STEP_SIZES[:, None] * (
            self.weights - self.previous
        )
        objectives = (
            np.square(candidates[:, :-1]).sum(axis=1) / 2 + self.problem.c * losses
        )
        if objectives[0] <= objectives[-1]:
            return False
        self.previous, self.weights = self.weights, candidates[objectives[:-1].argmin()]
        self.width, self.on_trial = self.previous_width, False
        return True


def _group_by_kernel_map(problems: Sequence[Problem]) -> list[list[int]]:
    """Group problem indices by kernel map and held-out folds, so each group shares coordinates."""
    groups: dict[tuple, list[int]] = {}
    for i, problem in enumerate(problems):
        groups.setdefault((problem.kernel_map, problem.held_out), []).append(i)
    return list(groups.values())


def _iter_kernel_chunks(
    problem: Problem, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the problem's training rows, each as a column of sign, count and kernel coordinates.

    Chunks are sized so that their kernel values fit in the CPU cache.
    """
    kernel_map = problem.kernel_map
    vectors = as_matrix(batch["features"])
    labels = batch["label"].to_numpy()
    train_indices = np.flatnonzero(
        ~np.isin(batch["fold"].to_numpy(), list(problem.held_out))
    )
    far_counts = np.zeros(2, np.int64)
    for row_slice in iter_row_slices(
        max(1, len(train_indices)), len(kernel_map.landmarks), _MAX_CACHED_VALUES
    ):
        coordinates, is_near = kernel_map.near_coordinates(
            vectors[train_indices[row_slice]]
        )
        far_counts += np.bincount(
            labels[train_indices[row_slice]][~is_near] > 0, minlength=2
        )
        signs = 2.0 * labels[train_indices[row_slice]][is_near] - 1
        yield np.vstack([signs, np.ones(len(signs)), coordinates.T])
    if far_counts.any():
        # Rows far from every landmark have identical coordinates, so aggregate them by label.
        yield np.vstack(
            [[-1, 1], far_counts, np.column_stack([kernel_map.far_coordinates] * 2)]
        )


def _prepare_batch(
    problems: Sequence[Problem], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield ``_iter_kernel_chunks`` output where small, and the raw batch for other ``fits``."""
    max_size = len(batch["features"].flatten())
    uncached_indices = []
    for indices in _group_by_kernel_map(problems):
        kernel_rows = np.hstack(list(_iter_kernel_chunks(problems[indices[0]], batch)))
        if kernel_rows.size <= max_size:
            metadata = {"fits": json.dumps(indices)}
            yield pa.record_batch(
                {"kernel_rows": as_vectors(kernel_rows)}, metadata=metadata
            )
        else:
            uncached_indices += indices
    if uncached_indices:
        yield batch.replace_schema_metadata({"fits": json.dumps(uncached_indices)})


def _compute_prepared_sums(
    descents: Mapping[int, _SolverState], batch: pa.RecordBatch
) -> dict[int, _PartialSums]:
    """Compute partial sums for the active fits listed in a batch from ``_prepare_batch``."""
    indices = [i for i in json.loads(batch.schema.metadata[b"fits"]) if i in descents]
    states = [descents[i] for i in indices]
    if "features" in batch.column_names:
        return dict(zip(indices, _compute_batch_sums(states, batch)))
    kernel_rows = batch["kernel_rows"].flatten().to_numpy().reshape(len(batch), -1)
    slices = iter_row_slices(
        max(1, kernel_rows.shape[1]), len(kernel_rows), _MAX_CACHED_VALUES
    )
    return dict(
        zip(
            indices,
            _compute_group_sums(states, (kernel_rows[:, chunk] for chunk in slices)),
        )
    )


def _compute_batch_sums(
    descents: Sequence[_SolverState], batch: pa.RecordBatch
) -> list[_PartialSums]:
    """Compute partial sums over a raw batch for each solver state in ``descents``."""
    sums = {}
    for indices in _group_by_kernel_map([state.problem for state in descents]):
        states = [descents[i] for i in indices]
        sums.update(
            zip(
                indices,
                _compute_group_sums(
                    states, _iter_kernel_chunks(states[0].problem, batch)
                ),
            )
        )
    return [sums[i] for i in range(len(descents))]


def _compute_group_sums(
    descents: Sequence[_SolverState], chunks: Iterator[np.ndarray]
) -> list[_PartialSums]:
    chunk_sums = (
        {
            i: state.sums(chunk[2:].T, chunk[0], chunk[1])
            for i, state in enumerate(descents)
        }
        for chunk in chunks
    )
    return list(reduce(_merge_sums, chunk_sums).values())


def _merge_sums(
    left: dict[int, _PartialSums], right: dict[int, _PartialSums]
) -> dict[int, _PartialSums]:
    merged = {
        i: _PartialSums(*map(np.add, left[i], right[i]))
        for i in left.keys() & right.keys()
    }
    return left | right | merged


def _run_solver(
    train_df: DataFrame, descents: Sequence[_SolverState], weight: float = 1.0
) -> bool:
    """Run all fits with each example weighted by ``weight`` and return whether all converged."""
    prepare = partial(_prepare_batch, [state.problem for state in descents])
    for state in descents:
        state.done = state.on_trial = False
    with reduction.prepared_batches(
        train_df.select("label", "fold", "features"), prepare
    ) as batches:
        for _ in range(_MAX_PASSES):
            active_states = {
                i: state for i, state in enumerate(descents) if not state.done
            }
            if not active_states:
                return True
            totals = reduction.reduce_batches(
                batches, partial(_compute_prepared_sums, active_states), _merge_sums
            )
            for i, state in active_states.items():
                state.advance(_PartialSums(*(weight * value for value in totals[i])))
    return all(state.done for state in descents)


def minimise(
    train_df: DataFrame,
    problems: Sequence[Problem],
    num_rows: int,
    min_class_count: int,
) -> list[np.ndarray]:
    """Solve each problem and return its weights, with the intercept last.

    ``train_df`` must be checkpointed and have ``num_rows`` rows and a ``fold`` column.
    ``min_class_count`` is the row count of the smallest class in any of the problems.
    """
    states = [
        _SolverState(p, np.zeros(p.kernel_map.basis.shape[1] + 1)) for p in problems
    ]
    for warm_up_rows in {problem.warm_up_rows for problem in problems} - {None}:
        fraction = min(
            1,
            max(
                warm_up_rows / num_rows,
                _WARM_UP_ROWS_PER_CLASS / max(1, min_class_count),
            ),
        )
        sample_df = train_df.filter(uniform_hash(seed=0) < fraction)
        sample_df = checkpoint_training_data(
            sample_df, num_training_partitions(round(fraction * num_rows))
        )
        _run_solver(
            sample_df,
            [s for s in states if s.problem.warm_up_rows == warm_up_rows],
            weight=1 / fraction,
        )
    if not _run_solver(train_df, states):
        raise ConvergenceError(f"Training had not settled after {_MAX_PASSES} passes")
    return [state.weights for state in states]
