"""Shared utilities for this package's small NumPy neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]

_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.99, 1e-8


def random_weights(
    rng: np.random.Generator, *shape: int, scale: float | None = None
) -> np.ndarray:
    """Sample Gaussian weights, scaled by default so a sum over the last axis has unit variance."""
    return rng.normal(0, shape[-1] ** -0.5 if scale is None else scale, shape).astype(
        np.float32
    )


def softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place, mapping ``values`` to (-1, 1). Similar to tanh at a tenth of the cost."""
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=values)


def softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``softsign`` from its outputs."""
    return np.square(1 - np.abs(activations))


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert ``logits`` to probabilities along ``axis``, in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis, keepdims=True)
    return logits


class Adam:
    """Adam optimiser with a learning rate that decays linearly to zero over ``steps`` updates."""

    def __init__(self, weights: Weights, rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def update(self, gradients: Weights) -> None:
        """Apply one optimisation step to the weights, in place."""
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - _SQUARE_DECAY**self._done) ** 0.5 / (1 - _DECAY**self._done)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - _DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            self._weights[name] -= (
                rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
