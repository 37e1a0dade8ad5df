"""A small convolutional network over windows of bytes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in UTF-8, so it is safe to use for padding partial windows.
PADDING = 0xFF

_TRAIN_BATCH_SIZE = 64
_WINDOWS_PER_CACHE_BLOCK = 16
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class ByteNetwork:
    """A byte-level CNN classifier: embeddings, multi-width filters, max pooling, ReLU and softmax.

    Filters of all widths are stored as the columns of one matrix, with narrower filters masked to
    zero beyond their width, so convolving a window takes a single matrix multiplication.
    """

    def __init__(
        self,
        n_classes: int,
        widths: tuple[int, ...],
        filters_per_width: int,
        embedding_dim: int,
        seed: int,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self.reach = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        self._in_use = np.arange(self.reach * embedding_dim)[:, None] < fan_in
        self.embedding = self._normal((256, embedding_dim), 1.0)
        self.filters = self._normal(self._in_use.shape, fan_in**-0.5) * self._in_use
        self.filter_bias = np.zeros(len(fan_in), np.float32)
        self.output = self._normal((len(fan_in), n_classes), 0.05)
        self.output_bias = np.zeros(n_classes, np.float32)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window of bytes."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_CACHE_BLOCK):
            block = slice(start, start + _WINDOWS_PER_CACHE_BLOCK)
            self._convolve(windows[block])[1].max(axis=0, out=pooled[block])
        return self._classify(pooled)[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimise the cross-entropy loss with Adam, using class-balanced batch sampling."""
        weights = (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )
        first_moments = [np.zeros_like(weight) for weight in weights]
        second_moments = [np.zeros_like(weight) for weight in weights]
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = self._random.choice(
            len(labels),
            (steps, _TRAIN_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        )
        for step, batch in enumerate(batches, 1):
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps)
            step_size *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            gradients = self.gradients(windows[batch], labels[batch])
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += (1 - _MEAN_DECAY) * (gradient - m)
                v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return mean loss gradients for embedding, filters, filter bias, output, output bias."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling backpropagates only through each filter's argmax position.
        row_indices = np.arange(len(windows))[:, None]
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_indices[0], row_indices], grad_pooled)
            * self._in_use
        )
        argmax_bytes = sliding_window_view(windows, self.reach, axis=1)[
            row_indices, max_indices[0]
        ].ravel()
        grad_input = (grad_pooled[:, :, None] * self.filters.T).reshape(
            len(argmax_bytes), -1
        )
        grad_embedding = np.stack(
            [np.bincount(argmax_bytes, column, 256) for column in grad_input.T], 1
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and then window."""
        ngrams = sliding_window_view(windows, self.reach, axis=1).transpose(1, 0, 2)
        patches = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _normal(self, shape: tuple[int, ...], scale: float | np.ndarray) -> np.ndarray:
        return (self._random.standard_normal(shape) * scale).astype(np.float32)
