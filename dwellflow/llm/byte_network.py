"""A small byte-level CNN in NumPy, with multiple kernel widths, max pooling and a softmax output."""

from collections.abc import Sequence

import numpy as np

_NUM_BYTE_VALUES = 256
_BATCH_SIZE = 96
_LEARNING_RATE = 0.03


class ByteNetwork:
    """Classifier for byte windows, passed as the zero-padded rows of a 2D array.

    Bytes are one-hot inputs, so convolution reduces to a sum of embedding lookups, one per kernel offset.
    """

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ):
        def init_weights(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        num_features = len(widths) * filters_per_width
        self.kernels = [
            init_weights(0.3 / width**0.5, width, _NUM_BYTE_VALUES, filters_per_width)
            for width in widths
        ]
        self.thresholds = np.zeros(num_features, np.float32)
        self.weights = init_weights(num_features**-0.5, num_features, num_classes)
        self.biases = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.thresholds, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, computed in batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.thresholds)), self.thresholds.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = np.hstack(
                [fmap.max(axis=0) for fmap in self._responses(windows[batch])]
            )
        return self._head(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in `parameters`."""
        fmaps = self._responses(windows)
        features, logit_grads = self._head(
            np.hstack([fmap.max(axis=0) for fmap in fmaps])
        )
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = logit_grads @ self.weights.T * (features > 0)

        kernel_grads = []
        for kernel, fmap, pooled_grad in zip(
            self.kernels, fmaps, np.hsplit(pooled_grads, len(fmaps)), strict=True
        ):
            max_positions = fmap.argmax(axis=0)
            kernel_grad = np.zeros_like(kernel)
            for offset in range(len(kernel)):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    kernel_grad[offset],
                    (input_bytes, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam and learning rate decay, randomly truncating windows to generalise to short texts."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        length = windows.shape[1]
        for step in range(1, steps + 1):
            indices = rng.integers(len(windows), size=_BATCH_SIZE)
            batch = windows[indices] * (
                np.arange(length)
                < rng.integers(length // 8, 3 * length, (_BATCH_SIZE, 1))
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(batch, labels[indices])
            for param, grad, m, v in zip(
                self.parameters, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-6)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, each with shape (positions, windows, filters)."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        fmaps = []
        for kernel in self.kernels:
            num_positions = len(bytes_by_position) - len(kernel) + 1
            fmaps.append(
                fmap := kernel[0].take(bytes_by_position[:num_positions], axis=0)
            )
            for offset in range(1, len(kernel)):
                fmap += kernel[offset].take(
                    bytes_by_position[offset : offset + num_positions], axis=0
                )
        return fmaps

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.thresholds, 0)
        logits = features @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
