"""Soft-margin support-vector classifier with optional probability calibration.

All training rows contribute to the loss. Only the kernel is approximated, using ``landmarks``
sampled rows, so model size is fixed and training time scales linearly with the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.functions.arrays import as_matrix, iter_row_slices
from tractwise.functions.schema import require_columns
from tractwise.models import hinge
from tractwise.models.base import (
    Classifier,
    checkpoint_training_data,
    num_training_partitions,
)
from tractwise.models.calibration import fit_sigmoids
from tractwise.models.kernels import GAMMA_RULES, KERNELS, KernelMap, resolve_gamma
from tractwise.operators.features import EXPLODE_FEATURES_SQL
from tractwise.operators.splits import draw_sample
from tractwise.runtime import create_literal_df, ship_package

CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Svm(Classifier):
    """A support-vector classifier with penalty ``c``. ``gamma`` is a number, "scale" or "auto".

    If ``probability`` is set, a sigmoid is fitted to out-of-fold margins.
    If ``warm_up_rows`` is set, training is warm-started from a fit on a sample of that size. This
    saves passes over a large table but shifts margins slightly, within the solver's tolerance.
    """

    c: float = 1.0
    gamma: float | str = "scale"
    kernel: str = "rbf"
    degree: int = 3
    coef0: float = 0.0
    landmarks: int = 128
    probability: bool = False
    warm_up_rows: int | None = None

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"kernel must be one of {', '.join(KERNELS)}, not {self.kernel}"
            )
        if isinstance(self.gamma, str) and self.gamma not in GAMMA_RULES:
            raise ValueError(
                f"gamma must be a number or one of {GAMMA_RULES}, not {self.gamma}"
            )
        if self.c <= 0 or self.landmarks < 1:
            raise ValueError(
                "The penalty c and the number of landmarks must be positive"
            )

    def parameters(self) -> dict[str, Any]:
        return {"kernel": self.kernel, "c": float(self.c), "gamma": str(self.gamma)}

    def fit(self, train: DataFrame) -> "SvmModel":
        return fit_all([self], train)[0]

    @classmethod
    def cross_predict_all(
        cls, candidates: Sequence[Self], examples: DataFrame
    ) -> DataFrame:
        """Train all candidates and folds in shared passes, then score them in one more pass."""
        trainer = _Trainer(examples)
        trials = [
            (idx, fold) for idx in range(len(candidates)) for fold in trainer.folds
        ]
        models = trainer.fit(
            [_FitRequest(candidates[idx], frozenset([fold])) for idx, fold in trials]
        )
        scorers = [_Scorer(*trial, model) for trial, model in zip(trials, models)]
        return _score(trainer.examples, scorers)


@dataclass(frozen=True, eq=False)
class SvmModel:
    """A fitted support-vector classifier with one coefficient per landmark."""

    kernel_map: KernelMap
    coefficients: np.ndarray
    intercept: float
    sigmoid: tuple[float, float] | None = None

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Return decision values for a batch. Identical vectors get identical values."""
        return _margins([self], vectors)[0]

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` (null unless calibrated) and ``prediction``.

        The prediction follows the sign of the margin, even if the probability disagrees.
        """
        return score_all([self], examples).drop("candidate")


def _margins(models: Sequence[SvmModel], vectors: np.ndarray) -> np.ndarray:
    """Return one row of decision values per model. All models must share a kernel map."""
    kernel_map = models[0].kernel_map
    margins = np.empty((len(models), len(vectors)))
    for rows in iter_row_slices(len(vectors), len(kernel_map.landmarks)):
        similarities = kernel_map.similarities(vectors[rows], repeatable=True)
        for idx, model in enumerate(models):
            margins[idx, rows] = (similarities * model.coefficients).sum(
                axis=1
            ) + model.intercept
    return margins


class _FitRequest(NamedTuple):
    svm: Svm
    held_out: frozenset[int]


class _Scorer(NamedTuple):
    candidate: int
    fold: int | None
    model: SvmModel


def _score(examples: DataFrame, scorers: Sequence[_Scorer]) -> DataFrame:
    """Apply each scorer's model to the rows in its fold, or to all rows if its fold is None."""
    scorer_groups: dict[tuple, list[_Scorer]] = {}
    for scorer in scorers:
        scorer_groups.setdefault((scorer.fold, scorer.model.kernel_map), []).append(
            scorer
        )

    def score_rows(
        rows: pa.RecordBatch, group: list[_Scorer]
    ) -> Iterator[pa.RecordBatch]:
        margins_by_model = _margins(
            [scorer.model for scorer in group], as_matrix(rows["features"])
        )
        for (candidate, _, model), margins in zip(group, margins_by_model):
            log_odds = pa.nulls(len(margins), pa.float64())
            if model.sigmoid:
                log_odds = pa.array(model.sigmoid[0] * margins + model.sigmoid[1])
            yield (
                rows.drop_columns("features")
                .append_column(
                    "candidate", pa.repeat(np.int32(candidate), len(margins))
                )
                .append_column("margin", pa.array(margins))
                .append_column("log_odds", log_odds)
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (fold, _), group in scorer_groups.items():
                rows = (
                    batch
                    if fold is None
                    else batch.filter(batch["fold"].to_numpy() == fold)
                )
                if rows.num_rows:
                    yield from score_rows(rows, group)

    ship_package(examples.sparkSession)
    score_fields = StructType.fromDDL("candidate int, margin double, log_odds double")
    schema = StructType([*examples.drop("features").schema, *score_fields])
    return examples.mapInArrow(score_batches, schema).selectExpr(
        "* EXCEPT (log_odds)",
        "1 / (1 + exp(-log_odds)) AS probability",
        "int(margin > 0) AS prediction",
    )


def _collect_group_statistics(
    examples: DataFrame, group_cols: Sequence[str] = ()
) -> list[Row]:
    """Collect each group's row count, class counts and statistics over all its feature values."""
    aggregates = (
        "count_if(position = 0) AS n",
        "count_if(position = 0 AND label = 1) AS positives",
        "count_if(position = 0 AND label = 0) AS negatives",
        "max(position) + 1 AS width",
        *("avg(value) AS mean", "var_pop(value) AS variance"),
        *("min(value) AS lowest", "max(value) AS highest"),
    )
    exploded_df = examples.selectExpr(*group_cols, "label", EXPLODE_FEATURES_SQL)
    return (
        exploded_df.groupBy(*group_cols)
        .agg(*map(F.expr, aggregates))
        .filter("n > 0")
        .collect()
    )


def _pooled_variance(groups: Sequence[Row]) -> float:
    if min(group.lowest for group in groups) == max(group.highest for group in groups):
        return 0.0
    sizes = [group.n for group in groups]
    mean = np.average([group.mean for group in groups], weights=sizes)
    return float(
        np.average([g.variance + (g.mean - mean) ** 2 for g in groups], weights=sizes)
    )


class _Trainer:
    """Fits multiple classifiers, each on its own subset of folds."""

    def __init__(self, examples: DataFrame):
        require_columns(
            examples, ["name", "label", "features", "fold"], "The training table"
        )
        self.folds = {
            row.fold: row
            for row in sorted(_collect_group_statistics(examples, ["fold"]))
        }
        self._size = sum(fold.n for fold in self.folds.values())
        if sum(self._classes(frozenset())) != self._size:
            raise ValueError("Every training label must be 0 or 1")
        self.examples = checkpoint_training_data(
            examples, num_training_partitions(self._size)
        )

    def fit(self, requests: Sequence[_FitRequest]) -> list[SvmModel]:
        """Fit one model per request. Calibration also holds out each training fold in turn."""
        if not all(all(self._classes(request.held_out)) for request in requests):
            raise ValueError(
                "A support-vector classifier needs both classes in its training set"
            )
        calibration_requests = {
            (idx, fold): _FitRequest(svm, held_out | {fold})
            for idx, (svm, held_out) in enumerate(requests)
            for fold in self.folds
            if svm.probability
            and fold not in held_out
            and self._remaining(held_out | {fold})
        }
        models = self._solve(
            list(dict.fromkeys([*requests, *calibration_requests.values()]))
        )
        sigmoids = self._calibrate(
            [_Scorer(*key, models[req]) for key, req in calibration_requests.items()]
        )
        fitted = []
        for idx, request in enumerate(requests):
            positives, negatives = self._classes(request.held_out)
            # Fall back to the smoothed class-1 prior when the margins are uninformative.
            sigmoid = sigmoids.get(
                idx, (0.0, float(np.log((positives + 1) / (negatives + 1))))
            )
            model = models[request]
            fitted.append(
                replace(model, sigmoid=sigmoid) if request.svm.probability else model
            )
        return fitted

    def _remaining(self, held_out: frozenset[int]) -> list[Row]:
        return [row for fold, row in self.folds.items() if fold not in held_out]

    def _classes(self, held_out: frozenset[int]) -> tuple[int, int]:
        folds = self._remaining(held_out)
        return sum(fold.positives for fold in folds), sum(
            fold.negatives for fold in folds
        )

    def _solve(self, requests: Sequence[_FitRequest]) -> dict[_FitRequest, SvmModel]:
        problems = [
            hinge.Problem(kernel_map, svm.c, held_out, svm.warm_up_rows)
            for (svm, held_out), kernel_map in zip(
                requests, self._kernel_maps(requests)
            )
        ]
        min_class_count = min(
            min(self._classes(request.held_out)) for request in requests
        )
        solutions = hinge.minimise(self.examples, problems, self._size, min_class_count)
        return {
            request: SvmModel(kernel_map, kernel_map.basis @ weights[:-1], weights[-1])
            for request, (kernel_map, *_), weights in zip(requests, problems, solutions)
        }

    def _kernel_maps(self, requests: Sequence[_FitRequest]) -> Iterator[KernelMap]:
        """Yield each request's kernel map, with gamma and landmarks from its own training rows."""
        min_train_rows = min(
            sum(self._classes(request.held_out)) for request in requests
        )
        scaled_sample_size = (
            2 * max(request.svm.landmarks for request in requests) + 32
        ) * self._size
        sample = draw_sample(
            self.examples, scaled_sample_size // min_train_rows, self._size
        ).toArrow()
        vectors = as_matrix(sample["features"])
        folds = sample["fold"].to_numpy()
        cache: dict[tuple, KernelMap] = {}
        for svm, held_out in requests:
            variance = _pooled_variance(self._remaining(held_out))
            gamma = resolve_gamma(svm.gamma, vectors.shape[1], variance)
            landmarks = vectors[~np.isin(folds, list(held_out))][: svm.landmarks]
            params = (svm.kernel, gamma, svm.degree, svm.coef0)
            yield cache.setdefault(
                (*params, svm.landmarks, held_out), KernelMap(*params, landmarks)
            )

    def _calibrate(self, scorers: Sequence[_Scorer]) -> dict[int, tuple[float, float]]:
        if not scorers:
            return {}
        sigmoids = fit_sigmoids(_score(self.examples, scorers), ["candidate"])
        return {row.candidate: (row.slope, row.intercept) for row in sigmoids.collect()}


def fit_all(classifiers: Sequence[Svm], train: DataFrame) -> list[SvmModel]:
    """Fit several classifiers on the same examples, sharing each pass over the data."""
    require_columns(train, ["name", "label", "features"], "The training table")
    # Calibration does not need exact fold sizes, so hash the name to avoid a shuffle.
    fold_expr = f"int(pmod(xxhash64('calibration', name), {CALIBRATION_FOLDS})) AS fold"
    trainer = _Trainer(train.selectExpr("name", "label", "features", fold_expr))
    return trainer.fit([_FitRequest(svm, frozenset()) for svm in classifiers])


def score_all(models: Sequence[SvmModel], examples: DataFrame) -> DataFrame:
    """Score the examples with every model in one pass. ``candidate`` holds the model's index."""
    return _score(
        examples, [_Scorer(idx, None, model) for idx, model in enumerate(models)]
    )


def kernel_widths(train: DataFrame) -> DataFrame:
    """Return ``gamma`` per ``rule``, with the ``n_train``, ``n_features`` and ``variance`` used."""
    statistics = _collect_group_statistics(train)
    if not statistics:
        raise ValueError("There are no training examples")
    n_rows = statistics[0].n
    n_features = statistics[0].width
    variance = _pooled_variance(statistics)
    gammas = {rule: resolve_gamma(rule, n_features, variance) for rule in GAMMA_RULES}
    return create_literal_df(
        train.sparkSession,
        [(rule, n_rows, n_features, variance, gamma) for rule, gamma in gammas.items()],
        "rule string, n_train bigint, n_features int, variance double, gamma double",
    )
