"""The k-nearest-neighbour classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.arrays import as_matrix, as_vectors
from tractwise.models.base import Classifier, with_prediction
from tractwise.operators.neighbours import NeighbourIndex
from tractwise.runtime import materialize

WEIGHTS = ("uniform", "distance")

# Round weighted votes so that floating-point error does not break ties.
_VOTE_DECIMALS = 12


@dataclass(frozen=True)
class Knn(Classifier):
    """Classifies by a uniform or inverse-distance vote of the ``k`` nearest training examples.

    If ``recall`` is set, the search is approximate and finds about that fraction of true neighbours.
    """

    k: int = 5
    weights: str = "uniform"
    recall: float | None = None

    def __post_init__(self) -> None:
        if self.weights not in WEIGHTS:
            raise ValueError(
                f"weights must be one of {', '.join(WEIGHTS)}, not {self.weights}"
            )
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    def parameters(self) -> dict[str, Any]:
        return {"k": self.k, "weights": self.weights}

    def fit(self, train_df: DataFrame) -> "KnnModel":
        return KnnModel(self, NeighbourIndex(train_df, self.k))

    @classmethod
    def cross_predict_all(cls, candidates: Sequence[Self], df: DataFrame) -> DataFrame:
        """Return out-of-fold predictions for all candidates from one search with the largest k."""
        index = NeighbourIndex(df, max(knn.k for knn in candidates), across_folds=True)
        votes_df = _votes(_search(candidates, index, df), candidates)
        return _explode_candidate_votes(materialize(votes_df.drop("nearest")))


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN classifier with an index of its training examples."""

    classifier: Knn
    index: NeighbourIndex

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, ``prediction`` and ``nearest``, the closest example's name."""
        return score_all([self.classifier], self.index, df).drop("candidate")


def score_all(
    candidates: Sequence[Knn], index: NeighbourIndex, df: DataFrame
) -> DataFrame:
    """Score each row once per ``candidate``, using a single neighbour search."""
    return _explode_candidate_votes(_votes(_search(candidates, index, df), candidates))


def _search(
    candidates: Sequence[Knn], index: NeighbourIndex, df: DataFrame
) -> DataFrame:
    if any(knn.k > index.k for knn in candidates):
        raise ValueError(f"The index only serves k up to {index.k}")
    recalls = [knn.recall for knn in candidates]
    probes = index.probes_for_recall(df, None if None in recalls else max(recalls))
    return index.nearest(df, probes)


def _votes(neighbours_df: DataFrame, candidates: Sequence[Knn]) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_probabilities(labels: pa.Array, distances: pa.Array) -> pa.Array:
        vote_shares = _cumulative_vote_shares(
            as_matrix(labels), as_matrix(distances, allow_infinite=True)
        )
        per_candidate = [vote_shares[knn.weights][:, knn.k - 1] for knn in candidates]
        return as_vectors(np.column_stack(per_candidate))

    votes = compute_probabilities("neighbours.neighbour_label", "neighbours.distance")
    nearest = F.expr("neighbours[0].neighbour AS nearest")
    return neighbours_df.select(
        F.expr("* EXCEPT (neighbours)"), nearest, votes.alias("_votes")
    )


def _explode_candidate_votes(votes_df: DataFrame) -> DataFrame:
    # Use posexplode_outer so that Spark does not re-evaluate the UDF to check for empty arrays.
    explode_expr = "posexplode_outer(_votes) AS (candidate, probability)"
    return with_prediction(votes_df.selectExpr("* EXCEPT (_votes)", explode_expr))


@np.errstate(divide="ignore")
def _cumulative_vote_shares(
    labels: np.ndarray, distances: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the class-1 vote share of the first 1, 2, ... neighbours for each of ``WEIGHTS``."""
    uniform = labels.cumsum(axis=1) / np.arange(1, labels.shape[1] + 1)
    # Neighbours at distance 0 outweigh all others, so only they vote.
    weights = np.where(distances[:, :1] == 0, distances == 0, 1 / distances)
    positive_weight = (weights * labels).cumsum(axis=1)
    total_weight = weights.cumsum(axis=1)
    weighted = np.divide(
        positive_weight, total_weight, out=uniform.copy(), where=total_weight > 0
    )
    return {"uniform": uniform, "distance": weighted.round(_VOTE_DECIMALS)}
