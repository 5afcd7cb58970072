"""Gradient-based optimisation utilities for the small models trained in this package."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: list[np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self.parameters = parameters
        self.decays = betas
        self.steps = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        beta1, beta2 = self.decays
        learning_rate *= (1 - beta2**self.steps) ** 0.5 / (1 - beta1**self.steps)
        for param, gradient, exp_avg, exp_avg_sq in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
