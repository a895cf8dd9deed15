"""The Adam optimizer (Kingma and Ba, 2015), for models that are fitted on a bounded sample."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer that updates the given parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = learning_rate, 0

    def step(self, gradients: list[np.ndarray], lr_scale: float = 1.0) -> None:
        """Apply one optimization step, with the learning rate multiplied by `lr_scale`."""
        self._steps += 1
        bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            param -= (
                lr_scale
                * self._rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
