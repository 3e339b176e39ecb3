"""A small convolutional network over fixed-length windows of bytes, in NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling, and a softmax
classifier (Kim, 2014).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64

# Pads windows to full length. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_EMBEDDING_SIZE = 8
_FILTER_WIDTHS = np.repeat([1, 2, 3, 5], [8, 24, 32, 32])
_WIDEST = int(_FILTER_WIDTHS.max())

# All filters are columns of one kernel. The mask selects the entries within each filter's width.
_FILTER_MASK = np.arange(_WIDEST).repeat(_EMBEDDING_SIZE)[:, None] < _FILTER_WIDTHS

# Windows per batch, sized so that their feature maps fit in the CPU cache.
_BATCH_WINDOWS = 48


def to_byte_windows(text: bytes) -> np.ndarray:
    """Split UTF-8 text into padded rows of ``WINDOW_BYTES``, lowercasing A-Z."""
    padded = text.lower() + bytes([PADDING]) * (-len(text) % WINDOW_BYTES)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN. Its weights take about 25 kB plus 400 bytes per class."""

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each window."""
        pooled = np.empty((len(windows), len(_FILTER_WIDTHS)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            self._convolve(_extract_patches(windows[batch]))[1].max(
                axis=0, out=pooled[batch]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteConvNet":
        """Return the gradient of the mean cross-entropy loss with respect to every weight."""
        patches = _extract_patches(windows)
        inputs, feature_maps = self._convolve(patches)
        max_indices = feature_maps.argmax(axis=0, keepdims=True)
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_pooled[None], 0)
        grad_feature_maps = grad_feature_maps.reshape(len(inputs), -1)
        grad_inputs = (grad_feature_maps @ self.kernel.T).reshape(-1, _EMBEDDING_SIZE)
        byte_ids = patches.astype(np.intp).ravel()
        return ByteConvNet(
            embedding=np.stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_inputs.T], axis=1
            ),
            kernel=inputs.T @ grad_feature_maps * _FILTER_MASK,
            filter_bias=grad_pooled.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def _convolve(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.kernel))
        return inputs, (inputs @ self.kernel).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return byte patches as wide as the widest filter, with axes (position, window, offset)."""
    by_position = np.full((WINDOW_BYTES + _WIDEST - 1, len(windows)), PADDING, np.uint8)
    by_position[:WINDOW_BYTES] = windows.T
    return sliding_window_view(by_position, _WIDEST, axis=0)


def init_network(num_classes: int, rng: np.random.Generator) -> ByteConvNet:
    """Create a network with randomly initialized weights."""

    def init_weights(shape: tuple[int, int], scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return ByteConvNet(
        embedding=init_weights((256, _EMBEDDING_SIZE), 0.3),
        kernel=init_weights(_FILTER_MASK.shape, 0.2) * _FILTER_MASK,
        filter_bias=np.zeros(len(_FILTER_WIDTHS), np.float32),
        output=init_weights((len(_FILTER_WIDTHS), num_classes), 0.1),
        output_bias=np.zeros(num_classes, np.float32),
    )


def train(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int, lr: float = 0.02
) -> ByteConvNet:
    """Train with Adam and linear learning rate decay, using class-balanced sampling.

    About a third of the windows are randomly truncated to mimic the last window of a text.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), rng)
    weights = list(vars(network).values())
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    for step, batch in enumerate(
        rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sample_probs), 1
    ):
        lengths = rng.integers(4, 3 * WINDOW_BYTES, (len(batch), 1))
        truncated = np.where(np.arange(WINDOW_BYTES) < lengths, windows[batch], PADDING)
        grads = vars(network.gradients(truncated, labels[batch])).values()
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, exp_avg, exp_avg_sq in zip(
            weights, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network
