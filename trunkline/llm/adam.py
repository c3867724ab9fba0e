"""The Adam optimiser (Kingma and Ba, 2015), used to train small models on bounded samples."""

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates named parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        """Apply one update to every parameter, using ``rate`` as the learning rate."""
        self._steps += 1
        bias_corrected_rate = (
            rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        for name, parameter in self._parameters.items():
            self._means[name] += (1 - _MEAN_DECAY) * (
                gradients[name] - self._means[name]
            )
            self._squares[name] += (1 - _SQUARE_DECAY) * (
                gradients[name] ** 2 - self._squares[name]
            )
            parameter -= (
                bias_corrected_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + _EPSILON)
            )
