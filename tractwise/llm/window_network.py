"""A neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax: one
over groups of tokens and one over the members of the token's group. Arrays have the batch axis
last, sorted by group, so that each group needs only one matrix multiplication.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tractwise.functions.arrays import iter_row_slices
from tractwise.llm.learning import (
    Weights,
    random_weights,
    softmax,
    softsign,
    softsign_derivative,
)

_POSITIONS_PER_BATCH = 4096


class _ForwardPass(NamedTuple):
    """Activations and targets of a forward pass, with the input positions permuted by ``order``."""

    order: np.ndarray
    neighbours: np.ndarray
    embedded: np.ndarray
    hidden: np.ndarray
    runs: list[tuple[int, slice]]
    groups: np.ndarray
    members: np.ndarray
    true_group: tuple[np.ndarray, np.ndarray]
    true_member: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token model with a context window of ``radius`` tokens on each side.

    The last hidden unit is fixed at 1 to provide the bias terms.
    """

    weights: Weights
    radius: int

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        radius: int,
        embed_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialise a network with output biases set from the unigram ``counts``.

        ``len(counts)`` must be a perfect square. One extra padding token represents positions
        beyond either end of a text.
        """
        num_groups = math.isqrt(len(counts))
        smoothed = counts.reshape(num_groups, num_groups) + 1.0
        weights = {
            "embedding": random_weights(rng, len(counts) + 1, embed_dim, scale=0.1),
            "hidden": random_weights(rng, hidden_dim, 2 * radius * embed_dim),
            "groups": random_weights(rng, num_groups, hidden_dim, scale=0.1),
            "members": np.zeros((num_groups, num_groups, hidden_dim), np.float32),
        }
        weights["groups"][:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        weights["members"][:, :, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return cls(weights, radius)

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token at ``positions``, given only its context."""
        log_probs = np.empty(len(positions))
        # Sort by token so that each batch contains few distinct groups.
        order = np.argsort(tokens[positions], kind="stable")
        for batch in iter_row_slices(len(positions), 1, _POSITIONS_PER_BATCH):
            fwd = self._forward(tokens, positions[order[batch]])
            joint_probs = (
                fwd.groups[fwd.true_group].astype(float) * fwd.members[fwd.true_member]
            )
            log_probs[order[batch][fwd.order]] = np.log(
                joint_probs.clip(np.finfo(float).tiny)
            )
        return log_probs

    def gradients(self, tokens: np.ndarray, positions: np.ndarray) -> Weights:
        """Compute the gradients of the mean negative log-likelihood at ``positions``."""
        weights = self.weights
        fwd = self._forward(tokens, positions)
        d_group_logits = fwd.groups
        d_member_logits = fwd.members
        hidden = fwd.hidden
        d_group_logits[fwd.true_group] -= 1
        d_member_logits[fwd.true_member] -= 1

        dw_members = np.zeros_like(weights["members"])
        d_hidden = weights["groups"].T @ d_group_logits
        for group, cols in fwd.runs:
            dw_members[group] = d_member_logits[:, cols] @ hidden[:, cols].T
            d_hidden[:, cols] += weights["members"][group].T @ d_member_logits[:, cols]
        d_hidden *= softsign_derivative(hidden)

        vocab_size, dim = weights["embedding"].shape
        w_by_feature = (
            weights["hidden"].reshape(len(hidden), -1, dim).T.reshape(-1, len(hidden))
        )
        d_embedded = (w_by_feature @ d_hidden).reshape(dim, -1)
        context_ids = fwd.neighbours.T.ravel()
        dw_embedding = np.array(
            [np.bincount(context_ids, row, vocab_size) for row in d_embedded]
        ).T
        grad_sums = {
            "embedding": dw_embedding.astype(hidden.dtype, order="C"),
            "hidden": d_hidden @ fwd.embedded,
            "groups": d_group_logits @ hidden.T,
            "members": dw_members,
        }
        return {name: total / len(positions) for name, total in grad_sums.items()}

    def _forward(self, tokens: np.ndarray, positions: np.ndarray) -> _ForwardPass:
        weights = self.weights
        num_groups = len(self.weights["groups"])
        order = np.argsort(tokens[positions], kind="stable")
        positions, batch_indices = positions[order], np.arange(len(positions))
        group_ids, member_ids = np.divmod(tokens[positions], num_groups)
        bounds = np.searchsorted(group_ids, np.arange(num_groups + 1)).tolist()
        runs = [
            (group, slice(a, b))
            for group, (a, b) in enumerate(pairwise(bounds))
            if a < b
        ]

        offsets = np.delete(np.arange(-self.radius, self.radius + 1), self.radius)
        context_ids = tokens.take(positions[:, None] + offsets).astype(np.intp)
        embedded = (
            weights["embedding"].take(context_ids, axis=0).reshape(len(positions), -1)
        )
        hidden = softsign(weights["hidden"] @ embedded.T)
        hidden[-1] = 1

        group_logits = weights["groups"] @ hidden
        member_logits = np.empty_like(group_logits)
        for group, cols in runs:
            np.matmul(
                weights["members"][group], hidden[:, cols], out=member_logits[:, cols]
            )
        probs = softmax(group_logits, axis=0), softmax(member_logits, axis=0)
        targets = (group_ids, batch_indices), (member_ids, batch_indices)
        return _ForwardPass(
            order, context_ids, embedded, hidden, runs, *probs, *targets
        )
