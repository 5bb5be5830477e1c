"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stopwise.operators.arrays import element_positions, starts


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF that scores ``features @ weights`` per item labelled 1, plus ``transitions[previous, current]``.

    Sequences are concatenated into one feature matrix, and ``lengths`` gives the length of each.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 0.1,
    ) -> ChainCrf:
        """Maximise the log-likelihood with L2 regularisation of ``penalty`` times half the squared parameter norm."""
        labels = labels.astype(np.int64)
        positions = element_positions(lengths)
        non_first = np.flatnonzero(positions)
        observed = np.r_[
            labels @ features,
            np.bincount(2 * labels[non_first - 1] + labels[non_first], minlength=4),
        ]
        step_indices = [
            np.flatnonzero(positions == step)
            for step in range(1, lengths.max(initial=0))
        ]

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(params)._expectations(
                features, lengths[lengths > 0], step_indices
            )
            value = log_partition - observed @ params + penalty * params @ params / 2
            return value, expected - observed + penalty * params

        return build_model(_minimise_bfgs(loss, np.zeros(len(observed))))

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two labels, only the score margin between the best paths ending in 1 and in 0 needs tracking.
        margins = (features @ self.weights).tolist()
        labels = [True] * len(margins)
        for start, length in zip(starts(lengths).tolist(), lengths.tolist()):
            for i in range(start + 1, start + length):
                prev_margin = margins[i - 1]
                margins[i] += max(trans_01, prev_margin + trans_11) - max(
                    trans_00, prev_margin + trans_10
                )
            threshold = 0.0
            for i in reversed(range(start, start + length)):
                labels[i] = margins[i] >= threshold
                threshold = trans_01 - trans_11 if labels[i] else trans_00 - trans_10
        return np.array(labels, bool)

    def _expectations(
        self, features: np.ndarray, lengths: np.ndarray, step_indices: list[np.ndarray]
    ):
        """Run forward-backward and return the summed log partition functions and the expected feature counts.

        ``step_indices`` holds the row indices of all sequences at each time step, starting from the second.
        """
        emissions = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        transition_counts = np.zeros((2, 2))
        for indices in step_indices:
            incoming = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        log_z = np.logaddexp(*forward[np.cumsum(lengths) - 1].T)
        forward -= np.repeat(log_z, lengths)[:, None]
        for indices in reversed(step_indices):
            outgoing = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
            transition_counts += np.exp(forward[indices - 1, :, None] + outgoing).sum(
                axis=0
            )
        return (
            log_z.sum(),
            np.r_[
                np.exp(forward[:, 1] + backward[:, 1]) @ features,
                transition_counts.ravel(),
            ],
        )


def _minimise_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search on a strictly convex ``loss`` that returns its value and gradient."""
    (value, gradient), identity = loss(params), np.eye(len(params))
    inv_hessian = identity
    while (expected_decrease := gradient @ inv_hessian @ gradient) > 1e-7 * max(
        value, 1
    ):
        step = -inv_hessian @ gradient
        step_size = min(1, 1 / np.abs(step).max())
        while (trial := loss(params + step_size * step))[
            0
        ] > value - 1e-4 * step_size * expected_decrease:
            step_size /= 4
        step = step_size * step
        grad_diff = trial[1] - gradient
        if step @ grad_diff <= 0:
            break
        correction = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inv_hessian = correction @ inv_hessian @ correction.T + np.outer(step, step) / (
            step @ grad_diff
        )
        params, (value, gradient) = params + step, trial
    return params
