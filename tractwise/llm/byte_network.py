"""A small NumPy convolutional network that classifies fixed-length byte windows.

Filters of several widths are convolved over the one-hot encoded bytes of a window, followed by
max-over-time pooling, a ReLU and a softmax layer (Kim, 2014). With one-hot input, the convolution
reduces to a sum of table lookups, one for each byte under the filter.
"""

from collections.abc import Sequence

import numpy as np

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_BATCH_WINDOWS = 512
_STEP_WINDOWS = 128
_LEARNING_RATE = 0.02


class ByteCNN:
    """Byte-level CNN. ``taps[k, byte, filter]`` is a filter's weight for a byte at offset ``k``."""

    def __init__(
        self, widths: Sequence[int], filters_per_width: int, classes: int, seed: int
    ):
        self._random = np.random.default_rng(seed)
        filter_widths = np.repeat(widths, filters_per_width)
        self._in_filter = (np.arange(max(widths))[:, None] < filter_widths)[:, None, :]
        self.taps = (
            self._initial(max(widths), 256, len(filter_widths)) * self._in_filter
        )
        self.weights = self._initial(len(filter_widths), classes)
        self.biases = np.zeros(classes, np.float32)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each byte window."""
        pooled = np.zeros((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            columns = self._columns(windows[start : start + _BATCH_WINDOWS])
            batch_max = pooled[start : start + _BATCH_WINDOWS]
            for position in range(windows.shape[1]):
                np.maximum(batch_max, self._responses(columns, position), out=batch_max)
        return self._softmax(pooled)

    def train(self, windows: np.ndarray, classes: np.ndarray, steps: int) -> None:
        """Minimise the cross-entropy loss with Adam, using class-balanced sampling.

        About half of the sampled windows are randomly truncated to mimic short texts and the last
        window of a text.
        """
        inv_freq = 1 / np.bincount(classes)[classes]
        batches = self._random.choice(
            len(classes), (steps, _STEP_WINDOWS), p=inv_freq / inv_freq.sum()
        )
        parameters = [self.taps, self.weights, self.biases]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        window_size = windows.shape[1]
        for step, indices in enumerate(batches, start=1):
            cutoffs = self._random.integers(
                window_size // 8, 2 * window_size, (len(indices), 1)
            )
            batch = np.where(
                np.arange(window_size) < cutoffs, windows[indices], PADDING
            )
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            gradients = self.gradients(batch, classes[indices])
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.001 * (gradient**2 - mean_square)
                param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients with respect to taps, weights and biases."""
        columns = self._columns(windows)
        rows = np.arange(len(windows))
        activations = self._responses(columns, np.arange(windows.shape[1]))
        pooled = np.maximum(activations.max(axis=0), 0)
        max_positions = (activations == pooled).argmax(axis=0)
        d_logits = self._softmax(pooled)
        d_logits[rows, classes] -= 1
        d_logits /= len(windows)

        d_activations = ((d_logits @ self.weights.T) * (pooled > 0)).ravel()
        d_taps = np.empty_like(self.taps)
        n_filters = len(self.weights)
        for offset, d_tap in enumerate(d_taps):
            bins = columns[
                max_positions + offset, rows[:, None]
            ] * n_filters + np.arange(n_filters)
            d_tap[:] = np.bincount(bins.ravel(), d_activations, d_tap.size).reshape(
                d_tap.shape
            )
        return [d_taps * self._in_filter, pooled.T @ d_logits, d_logits.sum(axis=0)]

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        """Transpose the windows, padded so that the widest filter can start at the last byte."""
        padded = np.pad(
            windows, ((0, 0), (0, len(self.taps) - 1)), constant_values=PADDING
        )
        return np.ascontiguousarray(padded.T, np.intp)

    def _responses(
        self, columns: np.ndarray, positions: int | np.ndarray
    ) -> np.ndarray:
        activations = self.taps[0].take(columns[positions], axis=0)
        for offset in range(1, len(self.taps)):
            activations += self.taps[offset].take(columns[positions + offset], axis=0)
        return activations

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _initial(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)


def split_byte_windows(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of ``length`` bytes.

    Return the windows and the window count of each text. Every text has at least one window.
    """
    counts = [max(-(-len(text) // length), 1) for text in texts]
    padded = (
        text.ljust(count * length, bytes([PADDING]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, length), np.array(
        counts
    )
