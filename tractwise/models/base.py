"""Base classes and shared utilities for classifiers."""

import dataclasses
import itertools
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce
from typing import Any, Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.schema import require_columns
from tractwise.runtime import run_concurrently, materialize

ROWS_PER_PARTITION = 100_000
_MIN_ROWS_PER_PARTITION = 4_000

# Concurrent fits improve cluster utilisation, but their models must all fit in memory at once.
_MAX_CONCURRENT_FITS = 3


class ConvergenceError(RuntimeError):
    """Raised when training reaches its iteration limit without converging."""


class Model(Protocol):
    """A fitted classifier."""

    def score(self, examples: DataFrame) -> DataFrame:
        """Return the examples with ``features`` replaced by ``probability`` and ``prediction``."""


class Classifier(ABC):
    """Base class for a classifier and its hyperparameters. Subclasses are frozen dataclasses."""

    @abstractmethod
    def fit(self, train: DataFrame) -> Model:
        """Fit a model to the training examples."""

    def parameters(self) -> dict[str, Any]:
        """Return the hyperparameters to show in reports, keyed by name."""
        return dataclasses.asdict(self)

    def describe(self) -> str:
        """Format the hyperparameters as a single line."""
        return ", ".join(f"{name}={value}" for name, value in self.parameters().items())

    def cross_predict(self, examples: DataFrame) -> DataFrame:
        """Return out-of-fold predictions, scoring each ``fold`` with a model fit on the others."""
        return self.cross_predict_all([self], examples).drop("candidate")

    @classmethod
    def cross_predict_all(
        cls, candidates: Sequence[Self], examples: DataFrame
    ) -> DataFrame:
        """Run ``cross_predict`` for each classifier, adding its index as the ``candidate`` column.

        This fits once per candidate and fold. Subclasses that can share work between fits
        override it.
        """
        require_columns(examples, ["fold"])
        folds = [row.fold for row in examples.select("fold").distinct().collect()]
        if len(folds) < 2:
            raise ValueError("Cross-validation needs examples in at least 2 folds")

        def fit_and_score(candidate_index: int, fold: int) -> DataFrame:
            model = candidates[candidate_index].fit(
                examples.filter(F.col("fold") != fold)
            )
            scored_df = model.score(examples.filter(F.col("fold") == fold))
            return materialize(
                scored_df.withColumn("candidate", F.lit(candidate_index))
            )

        trials = itertools.product(range(len(candidates)), folds)
        fits = [partial(fit_and_score, *trial) for trial in trials]
        scored_dfs = run_concurrently(
            examples.sparkSession, *fits, at_once=_MAX_CONCURRENT_FITS
        )
        return reduce(DataFrame.unionByName, scored_dfs)


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 if ``probability`` is strictly greater than 0.5, otherwise 0."""
    return scored_df.selectExpr("*", "int(probability > 0.5) AS prediction")


def num_training_partitions(
    num_rows: int, rows_per_partition: int = ROWS_PER_PARTITION, min_partitions: int = 8
) -> int:
    """Return the partition count for training. Only tiny inputs go below ``min_partitions``."""
    if not num_rows:
        raise ValueError("There are no training examples")
    max_useful_partitions = math.ceil(num_rows / _MIN_ROWS_PER_PARTITION)
    return max(
        min(min_partitions, max_useful_partitions),
        math.ceil(num_rows / rows_per_partition),
    )


def checkpoint_training_data(train: DataFrame, num_partitions: int) -> DataFrame:
    """Checkpoint the training data in balanced partitions with a deterministic row order.

    Training reads the data many times. The fixed layout makes seeded sampling reproducible on any
    cluster, and lets a lost executor's partitions be reread rather than recomputed.
    """
    repartitioned_df = train.repartition(num_partitions, "name")
    return materialize(
        repartitioned_df.sortWithinPartitions("name", "label", "features")
    )
