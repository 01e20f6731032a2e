"""A small convolutional text classifier in NumPy, based on Kim (EMNLP 2014).

A word's vector is the sum of its hashed rows in an embedding table. Filters of several widths are
convolved over the text, followed by ReLU, k-max pooling and a linear layer that outputs the logit.
Keeping the top k activations lets the network distinguish an isolated word from repeated use.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

_BLOCK_WORDS = 1 << 16
_BATCH_SIZE = 16
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.004
# Likelihood-ratio statistic above which an embedding row's label association is significant.
_SIGNIFICANCE_THRESHOLD = 18.0
_TYPICAL_WORD_COUNT = 300


@dataclass(frozen=True)
class Architecture:
    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 3


@dataclass
class ConvNet:
    """Text CNN with all filters in one matrix, where ``mask`` limits each filter to its width.

    ``weights`` has a row per filter and a column per pooled activation. ``bias`` holds an intercept
    and a log-length coefficient, since longer texts have higher maximum activations by chance.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    mask: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, architecture: Architecture, rng: np.random.Generator) -> Self:
        """Initialize randomly, biasing each filter towards the first dimension of its first word."""
        filter_sizes = (
            np.repeat(architecture.widths, architecture.filters_per_width)
            * architecture.dimensions
        )
        mask = np.arange(filter_sizes.max()) < filter_sizes[:, None]
        filters = rng.normal(0, 0.1, mask.shape) * mask
        filters[:, 0] += 0.5
        weights = np.full(
            (len(filter_sizes), architecture.peaks), 1 / len(filter_sizes)
        )
        params = (filters, mask, np.zeros(len(filter_sizes)), weights, np.zeros(2))
        embeddings = (
            rng.standard_normal(
                (architecture.buckets, architecture.dimensions), np.float32
            )
            / 100
        )
        return cls(embeddings, *(param.astype(np.float32) for param in params))

    def logits(self, rows: np.ndarray, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return one logit per text.

        ``rows`` holds each word's embedding row indices, and each text is an array of word indices.
        """
        vectors = self._vectors(rows)
        pooled = np.zeros((len(texts), *self.weights.shape), np.float32)
        for i, words in enumerate(texts):
            pooled[i] = self._pool(words, lambda block: vectors.take(block, axis=0))[0]
        lengths = np.fromiter(map(len, texts), float, len(texts))
        return (pooled * self.weights).sum(
            axis=(1, 2)
        ) + self.bias @ _build_length_features(lengths)

    def gradients(
        self, rows: np.ndarray, label: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute log-loss gradients for one text, given its words' embedding row indices in order.

        Returns the indices of the embedding rows to update, and the gradients for those rows, the
        filters, the filter biases, the output weights and the output bias.
        """
        pooled, positions = self._pool(rows, self._vectors)
        length_features = _build_length_features(np.array(len(rows)))
        error = (
            sigmoid((pooled * self.weights).sum() + self.bias @ length_features) - label
        )
        conv_grad = error * self.weights * (pooled > 0)

        embedding_dim = self.embeddings.shape[1]
        window_positions = positions[..., None] + np.arange(
            self.filters.shape[1] // embedding_dim
        )
        in_bounds = window_positions < len(rows)
        active_rows = rows[window_positions[in_bounds]]
        inputs = np.zeros((*window_positions.shape, embedding_dim), np.float32)
        inputs[in_bounds] = self._vectors(active_rows)
        word_grads = (conv_grad[..., None] * self.filters[:, None]).reshape(
            inputs.shape
        )[in_bounds]
        filter_grads = np.einsum("fp,fpwd->fwd", conv_grad, inputs).reshape(
            self.mask.shape
        )
        filter_grads *= self.mask
        embedding_grads = np.repeat(word_grads, rows.shape[1], axis=0)
        output_grads = [error * pooled, error * length_features]
        return active_rows.ravel(), [
            embedding_grads,
            filter_grads,
            conv_grad.sum(axis=1),
            *output_grads,
        ]

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        first_column, *other_columns = rows.T
        vectors = self.embeddings.take(first_column, axis=0)
        for column in other_columns:
            vectors += self.embeddings.take(column, axis=0)
        return vectors

    def _pool(
        self, words: np.ndarray, embed: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top k ReLU activations in descending order, and their positions."""
        width = self.filters.shape[1] // self.embeddings.shape[1]
        k = self.weights.shape[1]
        block_values, block_positions = [], []
        for start in range(0, max(len(words), 1), _BLOCK_WORDS):
            vectors = embed(words[start : start + _BLOCK_WORDS + width - 1])
            windows = np.zeros(
                (max(len(vectors), 1), width, vectors.shape[1]), np.float32
            )
            for offset in range(min(width, len(vectors))):
                windows[: len(vectors) - offset, offset] = vectors[offset:]
            feature_maps = (
                self.filters @ windows.reshape(len(windows), -1)[:_BLOCK_WORDS].T
            )
            top_values, positions = _pop_top_k(feature_maps, k)
            block_values.append(top_values)
            block_positions.append(start + positions)
        if len(block_values) > 1:
            top_values, top_indices = _pop_top_k(np.hstack(block_values), k)
            positions = np.take_along_axis(
                np.hstack(block_positions), top_indices, axis=1
            )
        return np.maximum(top_values + self.filter_bias[:, None], 0), positions


def _build_length_features(lengths: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(lengths), np.log1p(lengths / _TYPICAL_WORD_COUNT)])


def _pop_top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` values and their column indices, setting them to -inf in place."""
    rows = np.arange(len(values))
    top_values = np.empty((len(rows), k), np.float32)
    top_indices = np.empty((len(rows), k), int)
    for rank in range(k):
        max_indices = top_indices[:, rank] = values.argmax(axis=1)
        top_values[:, rank], values[rows, max_indices] = (
            values[rows, max_indices],
            -np.inf,
        )
    return top_values, top_indices


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train(
    rows: np.ndarray,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    architecture: Architecture,
    epochs: int,
) -> ConvNet:
    """Train all layers with mini-batch AdaGrad. The result is deterministic for a given input."""
    rng = np.random.default_rng(0)
    label_association = _compute_label_association(
        rows, texts, labels, architecture.buckets
    )
    model = ConvNet.untrained(architecture, rng)
    model.embeddings[:, 0] += label_association
    model.bias[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))

    dense_params = (model.filters, model.filter_bias, model.weights, model.bias)
    dense_accumulators = [np.full_like(param, 0.1) for param in dense_params]
    embedding_accumulator = np.full(architecture.buckets, 1e-3, np.float32)
    for _ in range(epochs):
        shuffled_indices = rng.permutation(len(texts))
        for start in range(0, len(shuffled_indices), _BATCH_SIZE):
            batch_indices = shuffled_indices[start : start + _BATCH_SIZE]
            batch_grads = [
                model.gradients(rows.take(texts[i], axis=0), labels[i])
                for i in batch_indices
            ]
            active_rows = np.concatenate(
                [row_indices for row_indices, _ in batch_grads]
            )
            embedding_grads, *dense_grads = zip(
                *(grads for _, grads in batch_grads), strict=True
            )
            for param, accumulator, grad in zip(
                dense_params, dense_accumulators, map(sum, dense_grads), strict=True
            ):
                accumulator += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
            embedding_grads = np.concatenate(embedding_grads, dtype=np.float32)
            np.add.at(
                embedding_accumulator, active_rows, (embedding_grads**2).sum(axis=1)
            )
            updates = (
                _EMBEDDING_LEARNING_RATE
                * embedding_grads
                / np.sqrt(embedding_accumulator[active_rows, None])
            )
            for column, column_updates in zip(
                model.embeddings.T, updates.T, strict=True
            ):
                np.subtract.at(column, active_rows, column_updates)
    return model


def _compute_label_association(
    rows: np.ndarray, texts: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Score each embedding row's association with label 1, to initialize one embedding dimension.

    Max pooling propagates gradients to only a few positions. With purely random initialization,
    it would rarely select the two or three predictive words among the hundreds in a text.
    """
    counts = np.zeros((2, num_buckets), np.float32)
    for words, label in zip(texts, labels, strict=True):
        np.add.at(counts[label], rows[np.unique(words)].ravel(), np.float32(1))
    class_priors = (counts.sum(axis=1, keepdims=True) + 0.5) / (counts.sum() + 1)
    smoothed_counts = counts + class_priors
    log_lift = np.log(smoothed_counts / (smoothed_counts.sum(axis=0) * class_priors))
    g_statistic = 2 * (counts * log_lift).sum(axis=0)
    positive_rate = smoothed_counts[1] / smoothed_counts.sum(axis=0)
    return (
        np.maximum(log_lift[1] - log_lift[0], 0)
        * positive_rate
        * sigmoid(g_statistic - _SIGNIFICANCE_THRESHOLD)
    )
