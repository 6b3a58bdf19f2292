"""A small byte-level convolutional network (based on Kim, 2014).

The network consists of a byte embedding, convolutions of several widths, global max pooling over
the window, and a softmax layer that outputs class probabilities.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from payledger.llm.adam import adam_minimise

FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 12
EMBEDDING_DIM = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# Sized so that the activations of one batch fit in the CPU cache.
_BATCH_SIZE = 32
_TRAINING_BATCH, _STEPS, _RATE = 64, 700, 0.02


class ByteNetwork(NamedTuple):
    """Network weights. Narrow filters are zero-padded so a single matmul applies all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and feature maps, both indexed by position and then window."""
        ngrams = sliding_window_view(
            windows.T.astype(np.intp, order="C"), MAX_FILTER_WIDTH, axis=0
        )
        patches = self.embedding.take(ngrams, axis=0, mode="clip").reshape(
            -1, MAX_FILTER_WIDTH * EMBEDDING_DIM
        )
        return ngrams, (patches @ self.filters).reshape(len(ngrams), len(windows), -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class probabilities for max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        batches = np.split(windows, range(_BATCH_SIZE, len(windows), _BATCH_SIZE))
        pooled = [self.convolve(batch)[1].max(axis=0) for batch in batches]
        return self.classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        ngrams, feature_maps = self.convolve(windows)
        hidden, grad_logits = self.classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling backpropagates only to the n-gram at each filter's argmax.
        argmax_ngrams = ngrams[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        patches = self.embedding[argmax_ngrams].reshape(*grad_pooled.shape, -1)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        grad_embedding = [
            np.bincount(argmax_ngrams.ravel(), grad, 256) for grad in grad_patches.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("wfp,wf->pf", patches, grad_pooled) * _filter_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def _filter_mask() -> np.ndarray:
    filter_sizes = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_DIM
    return np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None] < filter_sizes


def init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    """Create a network with random initial weights."""
    mask = _filter_mask()
    weights = (
        rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], num_classes)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(weight.astype(np.float32) for weight in weights))


def train_network(
    windows: np.ndarray, labels: np.ndarray, seed: int = 0
) -> ByteNetwork:
    """Train on zero-padded byte windows and zero-based labels, using class-balanced sampling.

    Some sampled windows are randomly truncated so the network also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), rng)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    batches = iter(rng.choice(len(labels), (_STEPS, _TRAINING_BATCH), p=sample_probs))
    positions = np.arange(windows.shape[1])

    def compute_batch_gradients() -> ByteNetwork:
        batch_indices = next(batches)
        lengths = rng.integers(
            2 * MAX_FILTER_WIDTH, 3 * len(positions), (len(batch_indices), 1)
        )
        return network.gradients(
            windows[batch_indices] * (positions < lengths), labels[batch_indices]
        )

    adam_minimise(network, compute_batch_gradients, _STEPS, _RATE)
    return network
