"""Nystroem kernel approximation from a few landmark examples (Williams and Seeger, 2001)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tractwise.functions.arrays import squared_norms

KERNELS = ("rbf", "linear", "poly", "sigmoid")
GAMMA_RULES = ("scale", "auto")

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are dropped as noise.
_EIGENVALUE_CUTOFF = 1e-11

# Lower bound on the RBF exponent to avoid subnormal floats, which are very slow.
_MIN_EXPONENT = -100.0


def resolve_gamma(gamma: float | str, n_features: int, variance: float | None) -> float:
    """Return gamma as given, 1 / n_features ("auto") or 1 / (n_features * variance) ("scale")."""
    if gamma == "scale":
        return 1 / (n_features * variance) if variance else 1.0
    return 1 / n_features if gamma == "auto" else float(gamma)


@dataclass(frozen=True, eq=False)
class KernelMap:
    """Maps examples to coordinates whose dot products approximate the kernel.

    The approximation is exact for a training set that consists of the landmarks.
    """

    kernel: str
    gamma: float
    degree: int
    coef0: float
    landmarks: np.ndarray

    def similarities(self, vectors: np.ndarray, repeatable: bool = False) -> np.ndarray:
        """Compute the kernel matrix between the vectors and the landmarks.

        With ``repeatable``, a row's result is bitwise identical at any position in the batch,
        which an optimised matrix product does not guarantee.
        """
        if self.kernel == "rbf":
            return _clipped_exp(self._exponents(vectors, repeatable))
        products = _dot_products(vectors, self.landmarks, repeatable)
        if self.kernel == "linear":
            return products
        shifted = self.gamma * products + self.coef0
        return shifted**self.degree if self.kernel == "poly" else np.tanh(shifted)

    @cached_property
    def _origin(self) -> np.ndarray:
        return np.median(self.landmarks, axis=0)

    def _exponents(self, vectors: np.ndarray, repeatable: bool = False) -> np.ndarray:
        left = vectors - self._origin
        right = self.landmarks - self._origin
        exponents = _dot_products(left, right, repeatable)
        exponents *= 2 * self.gamma
        exponents -= self.gamma * squared_norms(left)[:, None]
        exponents -= self.gamma * squared_norms(right)
        return exponents

    @cached_property
    def basis(self) -> np.ndarray:
        """The projection matrix from kernel values to coordinates."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.landmarks))
        above_cutoff = eigenvalues > np.abs(eigenvalues).max() * _EIGENVALUE_CUTOFF
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's coordinates, with a 1 appended for the intercept."""
        return self._project(self.similarities(vectors))

    def near_coordinates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``coordinates`` of vectors near any landmark, and a mask selecting them."""
        if self.kernel != "rbf":
            return self.coordinates(vectors), np.ones(len(vectors), bool)
        exponents = self._exponents(vectors)
        is_near = ~(exponents <= _MIN_EXPONENT).all(axis=1)
        return (
            self._project(
                _clipped_exp(exponents if is_near.all() else exponents[is_near])
            ),
            is_near,
        )

    @cached_property
    def far_coordinates(self) -> np.ndarray:
        """The coordinates shared by all vectors beyond the RBF cutoff for every landmark."""
        return self._project(
            _clipped_exp(np.full((1, len(self.landmarks)), _MIN_EXPONENT))
        )[0]

    def _project(self, similarities: np.ndarray) -> np.ndarray:
        return np.column_stack([similarities @ self.basis, np.ones(len(similarities))])


def _dot_products(left: np.ndarray, right: np.ndarray, repeatable: bool) -> np.ndarray:
    # Copy because a matrix times a view of itself uses another BLAS routine with different rounding.
    return np.einsum("ij,kj->ik", left, right) if repeatable else left @ right.copy().T


def _clipped_exp(exponents: np.ndarray) -> np.ndarray:
    return np.exp(exponents.clip(_MIN_EXPONENT, 0, out=exponents), out=exponents)
