"""A character-level CNN in NumPy that classifies a candidate span in its context (based on Kim 2014)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.batches import sizes_to_bounds, bounds_to_range_ids
from starcast.llm.calibration import sigmoid

CONTEXT = 24
_SYMBOLS = 128
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 24
_PARTS = 3
_POSITIONS_PER_STEP = 1 << 15
_BATCH, _RATE = 64, 0.01


def encode_with_context(text: str, start: int, end: int) -> bytes:
    """Encode a candidate span plus CONTEXT characters on each side as network input, replacing non-ASCII with `?`."""
    before = text[max(0, start - CONTEXT) : start]
    after = text[end : end + CONTEXT]
    return (before.rjust(CONTEXT) + text[start:end] + after.ljust(CONTEXT)).encode(
        "ascii", "replace"
    )


class CharNetwork(NamedTuple):
    """A CNN with an embedding, one convolutional layer, pooling, a hidden layer and a single output.

    Each filter is max-pooled and mean-pooled over three segments: the left context, the
    candidate and the right context. This allows candidates of any length.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNetwork:
        """Initialize weights randomly, except for three embedding dimensions that encode the character class."""
        embedding = rng.normal(0, 0.3, (_SYMBOLS, _EMBEDDING))
        embedding[:, :3] = [
            (char.islower(), char.isupper(), char.isdigit())
            for char in map(chr, range(_SYMBOLS))
        ]
        shapes = (
            (_WIDTH * _EMBEDDING, _FILTERS),
            (2 * _PARTS * _FILTERS, _HIDDEN),
            (_HIDDEN,),
        )
        filters, hidden, output = (
            rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes
        )
        params = (
            embedding,
            filters,
            np.zeros(_FILTERS),
            hidden,
            np.zeros(_HIDDEN),
            output,
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def fit(
        cls,
        examples: Sequence[bytes],
        is_true: np.ndarray,
        epochs: int = 6,
        seed: int = 0,
    ) -> CharNetwork:
        """Minimize log loss with Adam, decaying the learning rate linearly to 0."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for step, start in enumerate(range(0, len(order), _BATCH), 1):
            batch = order[start : start + _BATCH]
            grads = network.gradients([examples[i] for i in batch], is_true[batch])
            learning_rate = (
                _RATE
                * (1 - start / len(order))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def scores(self, examples: Sequence[bytes]) -> np.ndarray:
        """Return the predicted log odds of each example. Long inputs are pooled in chunks to bound memory use."""
        windows, bounds = _build_conv_windows(examples)
        maxima, sums = np.zeros((2, len(bounds) - 1, _FILTERS), self.filters.dtype)
        for start in range(0, bounds[-1], _POSITIONS_PER_STEP):
            _, activations = self._convolve(
                windows[start : start + _POSITIONS_PER_STEP]
            )
            end = start + len(activations)
            segments = slice(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, end),
            )
            segment_starts = (bounds[segments] - start).clip(min=0)
            maxima[segments] = np.maximum(
                maxima[segments], np.maximum.reduceat(activations, segment_starts)
            )
            sums[segments] += np.add.reduceat(activations, segment_starts)
        return self._head(maxima, sums, bounds)[-1]

    def gradients(self, examples: Sequence[bytes], is_true: np.ndarray) -> CharNetwork:
        """Compute the gradient of the mean log loss with respect to every parameter by backpropagation."""
        windows, bounds = _build_conv_windows(examples)
        embedded, activations = self._convolve(windows)
        maxima = np.maximum.reduceat(activations, bounds[:-1])
        pooled, hidden, scores = self._head(
            maxima, np.add.reduceat(activations, bounds[:-1]), bounds
        )

        grad_score = (sigmoid(scores) - is_true) / len(examples)
        grad_hidden = np.outer(grad_score, self.output) * (hidden > 0)
        grad_max, grad_mean = np.hsplit(
            (grad_hidden @ self.hidden.T).reshape(-1, 2 * _FILTERS), 2
        )
        segment_ids = bounds_to_range_ids(bounds)
        is_max = activations == maxima[segment_ids]
        grad_max = grad_max / np.add.reduceat(is_max, bounds[:-1], dtype=maxima.dtype)
        grad_sum = grad_mean / np.diff(bounds)[:, None].astype(maxima.dtype)
        grad_activation = (is_max * grad_max[segment_ids] + grad_sum[segment_ids]) * (
            activations > 0
        )
        grad_embedded = (grad_activation @ self.filters.T).reshape(-1, _EMBEDDING)
        char_ids = windows.ravel().astype(np.intp)
        return CharNetwork(
            np.column_stack(
                [np.bincount(char_ids, column, _SYMBOLS) for column in grad_embedded.T]
            ),
            embedded.T @ grad_activation,
            grad_activation.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_score,
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return embedded, np.maximum(embedded @ self.filters + self.filter_bias, 0)

    def _head(
        self, maxima: np.ndarray, sums: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        means = sums / np.diff(bounds)[:, None].astype(sums.dtype)
        pooled = np.hstack([maxima, means]).reshape(-1, len(self.hidden))
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output


def _build_conv_windows(examples: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded convolution window at every input position, and the bounds of the pooling segments."""
    padding = bytes(_WIDTH // 2)
    padded = np.frombuffer(
        b"".join(padding + example + padding for example in examples), np.uint8
    )
    bounds = sizes_to_bounds(
        [
            size
            for example in examples
            for size in (CONTEXT, len(example) - 2 * CONTEXT, CONTEXT)
        ]
    )
    window_starts = np.arange(bounds[-1]) + bounds_to_range_ids(bounds[::_PARTS]) * (
        _WIDTH - 1
    )
    return sliding_window_view(padded, _WIDTH)[window_starts], bounds
