"""Finite-difference gradient checking for backpropagation."""

import numpy as np
import pytest


def assert_gradients_match(network, loss_fn, gradient_fn) -> None:
    """Check each weight array's gradient against a central difference along a random direction."""
    rng, epsilon = np.random.default_rng(0), 1e-6
    for name, weights in network.weights.items():
        network.weights[name] = weights + rng.normal(0, 0.1, weights.shape)
    analytic_gradients = gradient_fn()
    for name, weights in network.weights.items():
        direction = rng.normal(size=weights.shape)
        losses = []
        for sign in (1, -1, 0):
            network.weights[name] = weights + sign * epsilon * direction
            losses.append(loss_fn())
        numeric_derivative = (losses[0] - losses[1]) / (2 * epsilon)
        assert np.sum(analytic_gradients[name] * direction) == pytest.approx(
            numeric_derivative, rel=1e-4
        ), name
