"""NumPy reference implementation of the k-NN study, using a full pairwise distance matrix."""

import hashlib
import math

import numpy as np

from tests.helpers import pairwise_auc

REPORTED_METRICS = ("accuracy", "precision", "recall", "auc")
KNN_PARAM_GRID = [
    (k, weights) for k in range(1, 21) for weights in ("uniform", "distance")
]


def metrics(labels: np.ndarray, predictions: np.ndarray) -> dict[str, float]:
    """Compute accuracy, precision, recall and F1; the last three are 0 on a zero denominator."""
    true_positives = np.sum((labels == 1) & (predictions == 1))
    return {
        "accuracy": np.mean(labels == predictions),
        "precision": true_positives / max(1, predictions.sum()),
        "recall": true_positives / max(1, labels.sum()),
        "f1": 2 * true_positives / max(1, labels.sum() + predictions.sum()),
    }


class Study:
    """Holdout and five-fold cross-validation of a k-NN classifier. Input order breaks ties."""

    def __init__(self, names, vectors, labels):
        self.names = np.array(names)
        self.labels = np.array(labels, int)
        self.vectors = np.array(vectors, float)
        self.distances = np.array(
            [np.linalg.norm(self.vectors - v, axis=1) for v in self.vectors]
        )
        self.is_test = np.zeros(len(names), bool)
        self.folds = np.zeros(len(names), int)
        self.is_test[self._shuffled("42:")[: math.ceil(len(names) / 5)]] = True
        order = self._shuffled("fold:42:")
        for class_indices in (order[self.labels[order] == label] for label in (0, 1)):
            self.folds[class_indices] = np.arange(len(class_indices)) % 5
        self._across_folds = self._nearest(self.folds[:, None] != self.folds)

    def training_part(self) -> "Study":
        """Return a new study containing only the training examples."""
        return Study(
            *(
                values[~self.is_test]
                for values in (self.names, self.vectors, self.labels)
            )
        )

    def holdout_scores(self, k: int, weights: str) -> np.ndarray:
        """Return the predicted positive-class probability of each test example."""
        return self._vote(self._nearest(~self.is_test), k, weights)[self.is_test]

    def holdout_metrics(self, k: int, weights: str) -> list[float]:
        """Compute ``REPORTED_METRICS`` on the test set."""
        labels = self.labels[self.is_test]
        scores = self.holdout_scores(k, weights)
        return [
            *map(metrics(labels, scores > 0.5).get, REPORTED_METRICS[:3]),
            pairwise_auc(labels, scores),
        ]

    def fold_mean(self, metric: str, k: int, weights: str) -> float:
        """Return the unweighted mean of a metric over the five folds."""
        predictions = self._vote(self._across_folds, k, weights) > 0.5
        fold_masks = (self.folds == fold for fold in range(5))
        return np.mean(
            [
                metrics(self.labels[mask], predictions[mask])[metric]
                for mask in fold_masks
            ]
        )

    def fold_metrics(self, k: int, weights: str) -> list[float]:
        """Compute ``REPORTED_METRICS`` averaged over the folds, except AUC, which is pooled."""
        auc = pairwise_auc(self.labels, self._vote(self._across_folds, k, weights))
        return [
            *(self.fold_mean(metric, k, weights) for metric in REPORTED_METRICS[:3]),
            auc,
        ]

    def winner(self, metric: str) -> tuple[int, str]:
        """Return the (k, weights) with the best cross-validation score. Grid order breaks ties."""
        return max(
            KNN_PARAM_GRID,
            key=lambda candidate: round(self.fold_mean(metric, *candidate), 12),
        )

    def _shuffled(self, salt: str) -> np.ndarray:
        digests = [
            hashlib.md5(f"{salt}{name}".encode()).hexdigest() for name in self.names
        ]
        return np.argsort(digests, kind="stable")

    def _nearest(self, candidate_mask: np.ndarray) -> np.ndarray:
        return np.argsort(
            np.where(candidate_mask, self.distances, np.inf), axis=1, kind="stable"
        )

    def _vote(self, nearest: np.ndarray, k: int, weights: str) -> np.ndarray:
        distances = np.take_along_axis(self.distances, nearest[:, :k], axis=1)
        inverse_distances = np.where(
            distances[:, :1] == 0, distances == 0, 1 / distances.clip(1e-300)
        )
        vote_weights = (
            inverse_distances if weights == "distance" else np.ones_like(distances)
        )
        return np.average(
            self.labels[nearest[:, :k]], axis=1, weights=vote_weights
        ).round(12)
