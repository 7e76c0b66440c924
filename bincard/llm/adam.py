"""The Adam optimiser (Kingma and Ba, 2015) for a flat array of weights."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    def __init__(
        self, weights: np.ndarray, learning_rate: float, weight_decay: float = 0.0
    ):
        self.weights = weights
        self.rate = learning_rate
        self._weight_decay = weight_decay
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        """Run one optimisation step with the given loss gradient, updating the weights in place."""
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            self.rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        self.weights *= 1 - self.rate * self._weight_decay
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + _EPSILON)
