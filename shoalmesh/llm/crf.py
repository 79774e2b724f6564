"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from shoalmesh.llm.arrays import RaggedArray
from shoalmesh.llm.learning import sigmoid, minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights for the true label and transition weights for adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of the sequences delimited by `offsets`, using Viterbi."""
        sequences = RaggedArray((features * self.weights).sum(axis=1), offsets)
        labels = [
            label
            for emissions in sequences
            for label in self._best_path(emissions.tolist())
        ]
        return np.array(labels, dtype=bool)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return the MAP estimate under a unit-variance Gaussian prior centred on this model.

        `labels` has one row per sequence, and `features` has an additional feature axis.
        """
        prior = np.append(self.weights, self.transitions)
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        flat_features = features.reshape(labels.size, -1)

        def gradient(params: np.ndarray) -> np.ndarray:
            model = self._unflatten(params)
            marginals, expected_counts = model._expectations(
                (flat_features @ model.weights).reshape(labels.shape)
            )
            nll_grad = np.append(
                (marginals - labels).ravel() @ flat_features,
                expected_counts.ravel() - observed_counts,
            )
            return nll_grad + params - prior

        return self._unflatten(minimize(gradient, prior, n_steps=150).round(3))

    @classmethod
    def _unflatten(cls, params: np.ndarray) -> Self:
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def _best_path(self, emissions: list[float]) -> list[bool]:
        if not emissions:
            return []
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        false_score = 0.0
        true_score = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_false = false_score + false_to_false, true_score + true_to_false
            to_true = false_score + false_to_true, true_score + true_to_true
            backpointers.append((to_false[1] >= to_false[0], to_true[1] >= to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + emission
        path = [true_score >= false_score]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]

    def _expectations(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute true-label marginals and expected transition counts with forward-backward."""
        probs = sigmoid(emissions.T)
        unary = np.stack([1 - probs, probs], axis=1)
        pairwise = np.exp(self.transitions)
        forward = unary.copy()
        backward = np.ones_like(unary)
        expected_counts = np.zeros((2, 2))
        norms = np.ones_like(probs)
        for step in range(1, len(unary)):
            forward[step] *= pairwise.T @ forward[step - 1]
            norms[step] = forward[step].sum(axis=0)
            forward[step] /= norms[step]
        for step in range(len(unary) - 1, 0, -1):
            message = unary[step] * backward[step] / norms[step]
            backward[step - 1] = pairwise @ message
            expected_counts += pairwise * (forward[step - 1] @ message.T)
        return (forward * backward)[:, 1].T, expected_counts
