"""The log-bilinear model of Mnih and Hinton (2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context tokens' embeddings are multiplied by position-specific matrices and summed into a predicted embedding.
A class's logit is the inner product of its output embedding with that prediction, plus a bias and its log prior.
"""

from typing import NamedTuple

import numpy as np

from waypost.llm.optimisers import sigmoid

BATCH_TOKENS = 4096
# Number of tokens that share noise samples, so that noise scores can be computed by matrix multiplication.
GROUP_TOKENS = 64
NOISE_CLASSES = 8
LEARNING_RATE = 0.1
# Initial value of the AdaGrad accumulators. Keeps the first updates to rarely seen embeddings small.
INITIAL_ACCUMULATOR_VALUE = 4.0
SCORING_TOKENS = 512
# exp(x) neither overflows nor underflows in float32 while abs(x) is within this limit.
SAFE_EXPONENT = 60


class LogBilinear(NamedTuple):
    """Weights: context embeddings (``inputs``), position matrices (``positions``), class embeddings (``outputs``)."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_inputs: int,
        num_classes: int,
        context_size: int,
        embedding_dim: int,
        seed: int,
    ) -> "LogBilinear":
        """Initialise a model that predicts the prior for any context."""
        rng = np.random.default_rng(seed)
        params = (
            np.zeros((num_inputs, embedding_dim)),
            np.tile(np.eye(embedding_dim), (context_size, 1)),
            rng.normal(0, 0.1, (num_classes, embedding_dim)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def shifted(self, delta: np.ndarray) -> "LogBilinear":
        """Return a new model with ``delta`` added to the flattened parameters."""
        params = np.split(
            (self.flat() + delta).astype(np.float32),
            np.cumsum([param.size for param in self[:-1]]),
        )
        return LogBilinear(*(new.reshape(old.shape) for new, old in zip(params, self)))

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each class given its context, normalised over all classes.

        Noise-contrastive training keeps the normaliser near 1, so it is computed directly by matrix multiplication,
        falling back to log-sum-exp only where it risks overflow or underflow.
        """
        result = np.empty(len(classes))
        offsets = self.biases + np.log(prior)
        exp_offsets = np.exp(offsets).astype(np.float32)
        for start in range(0, len(classes), SCORING_TOKENS):
            batch = slice(start, start + SCORING_TOKENS)
            predicted = self._gathered(contexts[batch]) @ self.positions
            scores = self.outputs @ predicted.T
            result[batch] = scores[classes[batch], np.arange(len(predicted))]
            with np.errstate(all="ignore"):
                log_normalisers = np.log(exp_offsets @ np.exp(scores, out=scores))
            if (unstable := ~(np.abs(log_normalisers) < SAFE_EXPONENT)).any():
                log_normalisers[unstable] = np.logaddexp.reduce(
                    predicted[unstable] @ self.outputs.T + offsets, axis=1
                )
            result[batch] -= log_normalisers
        return result + offsets[classes]

    def gradients(
        self, contexts: np.ndarray, classes: np.ndarray, noise: np.ndarray
    ) -> "LogBilinear":
        """Return the gradients of the NCE loss, contrasting each true class with its group's row of ``noise``.

        Noise is sampled from the prior, so the prior cancels out of the log odds.
        """
        num_groups, num_samples = noise.shape
        context_embeddings = self._gathered(contexts)
        predicted = context_embeddings @ self.positions
        grouped = predicted.reshape(num_groups, -1, predicted.shape[1])
        true_embeddings = self.outputs.take(classes, axis=0)
        noise_embeddings = self.outputs[noise]
        logit_offsets = self.biases - np.float32(np.log(num_samples))

        grad_true = (
            sigmoid(
                np.einsum("ij,ij->i", predicted, true_embeddings)
                + logit_offsets[classes]
            )[:, None]
            - 1
        )
        grad_noise = sigmoid(
            grouped @ noise_embeddings.mT + logit_offsets[noise][:, None, :]
        )
        grad_predicted = grad_true * true_embeddings + (
            grad_noise @ noise_embeddings
        ).reshape(predicted.shape)
        grad_noise_embeddings = grad_noise.mT @ grouped
        return LogBilinear(
            _scatter_add(self.inputs, contexts, grad_predicted @ self.positions.T),
            context_embeddings.T @ grad_predicted,
            _scatter_add(self.outputs, classes, grad_true * predicted)
            + _scatter_add(self.outputs, noise, grad_noise_embeddings),
            _scatter_add(self.biases, classes, grad_true)
            + _scatter_add(self.biases, noise, grad_noise.sum(axis=1)),
        )

    def _gathered(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` by row index into a new array shaped like ``table``."""
    width = table.size // len(table)
    sums = np.zeros(table.size, table.dtype)
    np.add.at(
        sums,
        (row_indices.reshape(-1, 1) * width + np.arange(width)).ravel(),
        values.ravel(),
    )
    return sums.reshape(table.shape)


class Trainer:
    """Train a copy of a model with AdaGrad."""

    def __init__(self, start: LogBilinear, prior: np.ndarray, seed: int):
        self.model = start.shifted(np.zeros(1))
        self._squares = [
            np.full_like(param, INITIAL_ACCUMULATOR_VALUE) for param in start
        ]
        self._prior = prior
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, classes: np.ndarray) -> None:
        """Train for one shuffled epoch, padding the last group with examples from the start of the epoch."""
        order = np.resize(
            self._random.permutation(len(classes)),
            -(-len(classes) // GROUP_TOKENS) * GROUP_TOKENS,
        )
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            noise = self._random.choice(
                len(self._prior),
                (len(batch) // GROUP_TOKENS, NOISE_CLASSES),
                p=self._prior,
            )
            gradients = self.model.gradients(
                contexts.take(batch, axis=0), classes[batch], noise
            )
            for param, gradient, accumulator in zip(
                self.model, gradients, self._squares
            ):
                accumulator += gradient * gradient
                param -= LEARNING_RATE * gradient / np.sqrt(accumulator)
