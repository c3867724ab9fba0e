"""FTRL-proximal logistic regression (McMahan et al., 2013) over sparse examples."""

import numpy as np

from trunkline.llm.ngrams import sigmoid


class FtrlProximal:
    """An online learner with per-coordinate learning rates that decay as each coordinate accumulates gradients.

    A weight is exactly zero until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    def __init__(
        self, num_features: int, alpha: float, beta: float, l1: float, l2: float
    ):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._pull = np.zeros(num_features)
        self._gradient_norm = np.zeros(num_features)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the regularised loss over the examples seen so far."""
        linear_term = self._pull[indices]
        quadratic_term = (
            self._beta + self._gradient_norm[indices]
        ) / self._alpha + self._l2
        return (linear_term.clip(-self._l1, self._l1) - linear_term) / quadratic_term

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example, given as distinct feature indices and their values."""
        weights = self.weights(indices)
        gradient = (sigmoid(weights @ values) - label) * values
        old_norm = self._gradient_norm[indices]
        new_norm = np.sqrt(old_norm * old_norm + gradient * gradient)
        self._pull[indices] += gradient - (new_norm - old_norm) / self._alpha * weights
        self._gradient_norm[indices] = new_norm
