"""A NumPy convolutional classifier over byte windows (based on Kim, 2014).

Filters of several widths slide over one-hot encoded bytes, so a convolution is a sum of table
lookups. Each filter's output goes through global max pooling and a ReLU into a softmax layer.
"""

import numpy as np

WINDOW_BYTES = 128
KERNEL_WIDTHS = (2, 3, 5)
# This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
# Small enough for the feature maps to fit in the CPU cache.
WINDOWS_PER_BATCH = 64


class ByteCnn:
    """A CNN with ``filters`` filters per width. Windows are rows of ``WINDOW_BYTES`` bytes."""

    def __init__(self, classes: int, filters: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shapes = [
            *((width, 256, filters) for width in KERNEL_WIDTHS),
            (len(KERNEL_WIDTHS) * filters, classes),
        ]
        *self.kernels, self.weights = (
            np.float32(rng.normal(0, 0.1, shape)) for shape in shapes
        )
        self.thresholds = np.zeros(len(KERNEL_WIDTHS) * filters, np.float32)
        self.biases = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.thresholds, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(self.thresholds)), self.weights.dtype)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            inputs = windows[batch].T.astype(np.intp, order="C")
            pooled[batch] = np.hstack(
                [_convolve(k, inputs).max(axis=0) for k in self.kernels]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``parameters``."""
        inputs = windows.T.astype(np.intp, order="C")
        feature_maps = [_convolve(kernel, inputs) for kernel in self.kernels]
        hidden, logit_grad = self._classify(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        )
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pooled_grad = (logit_grad @ self.weights.T) * (hidden > 0)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, upstream_grad in zip(
            kernel_grads, feature_maps, np.hsplit(pooled_grad, len(KERNEL_WIDTHS))
        ):
            # Max pooling backpropagates only to the bytes at each filter's argmax position.
            max_positions = feature_map.argmax(axis=0)
            for offset, table_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    table_grad,
                    (input_bytes, np.arange(table_grad.shape[1])),
                    upstream_grad,
                )
        return [
            *kernel_grads,
            -pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> None:
        """Train with the Adam optimiser and class-balanced sampling.

        About half of the windows are randomly truncated so the model generalises to short texts.
        """
        rng = np.random.default_rng(seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (steps, WINDOWS_PER_BATCH),
            p=sample_weights / sample_weights.sum(),
        )
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step, batch in enumerate(batches, 1):
            lengths = rng.integers(8, 2 * WINDOW_BYTES, (len(batch), 1))
            augmented = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch], PAD_BYTE
            )
            grads = self.gradients(augmented, labels[batch])
            learning_rate = (
                0.02
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                self.parameters, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled - self.thresholds, 0)
        # Unlike matmul, einsum rounds identically regardless of a window's position in the batch.
        logits = np.einsum("wf,fc->wc", hidden, self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve ``(position, window)`` bytes into ``(position, window, filter)`` feature maps."""
    output_length = len(inputs) - len(kernel) + 1
    output = kernel[0].take(inputs[:output_length], axis=0, mode="clip")
    for offset in range(1, len(kernel)):
        output += kernel[offset].take(
            inputs[offset : offset + output_length], axis=0, mode="clip"
        )
    return output
