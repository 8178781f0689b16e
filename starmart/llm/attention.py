"""One layer of causal self-attention, with its gradient and optimiser, for use inside tasks.

The network reads batches of windows. The first ``overlap`` places of a window are context that the
window before it has already predicted; each of the other ``stride`` places predicts the class of
its next token from itself and the places to its left.
"""

import math
from dataclasses import dataclass

import numpy as np

from starmart.llm.texts import lengths_to_offsets, ranges

# Windows per matrix product: enough to hide the cost of a call, few enough to stay in the cache.
BATCH_WINDOWS = 128

# Exponentials are taken to base 2, which is faster. Attention scores stay within so many bits of 0,
# clear of overflow and of subnormal numbers, on which processors are very slow.
_BITS_PER_NAT = math.log2(math.e)
_SCORE_BITS = 30


@dataclass(frozen=True)
class ModelDimensions:
    """The network's sizes; ``width`` is even. By default a core trains on 2M tokens a second."""

    embeddings: int = 4096
    width: int = 16
    classes: int = 64
    overlap: int = 8
    stride: int = 24

    @property
    def window(self) -> int:
        return self.overlap + self.stride

    @property
    def layer_rows(self) -> list[int]:
        """All weights are one matrix: embedding, position, query, value and output rows."""
        return [self.embeddings, self.window, self.width, self.width, self.classes]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Random weights under an output layer of zeros, which leaves the class prior as it is."""
        weights = np.random.default_rng(seed).normal(
            0, 0.2, (sum(self.layer_rows), self.width)
        )
        weights[-self.classes :] = 0
        return weights.astype(np.float32)


@dataclass
class Windows:
    """Overlapping windows in which every token of some texts is a target exactly once."""

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(
        cls, ids: np.ndarray, offsets: np.ndarray, boundary: int, shape: ModelDimensions
    ) -> "Windows":
        """Each text is preceded by ``boundary`` ids as context, and ends with one as a target."""
        lengths = np.diff(offsets)
        counts = lengths // shape.stride + 1
        lead = shape.overlap + 1
        places = lengths_to_offsets(lead + counts * shape.stride)
        padded = np.full(places[-1] + shape.window + 1, boundary, ids.dtype)
        for place, start, end in zip(
            places.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            padded[place + lead : place + lead + end - start] = ids[start:end]

        done = ranges(0, counts) * shape.stride
        views = np.lib.stride_tricks.sliding_window_view(padded, shape.window + 1)
        spans = views[np.repeat(places[:-1], counts) + done]
        is_token = (
            np.arange(shape.stride) <= (np.repeat(lengths, counts) - done)[:, None]
        )
        return cls(spans[:, :-1], spans[:, lead:], is_token, lengths_to_offsets(counts))


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    """BLAS multiplies small matrices in place, but first copies large ones."""
    return rows.reshape(math.gcd(len(rows), 8), -1, rows.shape[1])


def _project(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The flat index of one column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


class AttentionNetwork:
    """Single-head attention with a residual connection, a tanh and a softmax over classes.

    With one head, the query and key projections act only through their product, and so do the
    value and output projections; each pair is kept as one matrix. The softmax rescales ``prior``.
    """

    def __init__(
        self, shape: ModelDimensions, weights: np.ndarray, prior: np.ndarray
    ) -> None:
        self.shape = shape
        self.weights = weights.copy()
        self._prior = prior.astype(weights.dtype)
        layers = np.split(self.weights, np.cumsum(shape.layer_rows)[:-1])
        self._embedding, self._position, self._query, self._value, self._output = layers
        self._visible = np.tri(shape.stride, shape.window, shape.overlap, weights.dtype)
        self._embedding_pairs = np.arange(self._embedding.size // 2).reshape(
            shape.embeddings, -1
        )
        self._ones = np.ones(shape.window, weights.dtype)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        width = self.shape.width
        by_window = (len(inputs), self.shape.stride, -1)
        states = self._embedding.take(inputs, axis=0)
        states += self._position
        own = states[:, self.shape.overlap :].reshape(-1, width)
        queries = _project(own, self._query).reshape(by_window)

        keys = np.ascontiguousarray(states.mT)
        attention = (queries * _BITS_PER_NAT) @ keys
        np.exp2(attention.clip(-_SCORE_BITS, _SCORE_BITS, out=attention), out=attention)
        attention *= self._visible
        scale = 1 / (attention.reshape(len(own), -1) @ self._ones)[:, None]
        mixed = (attention @ states).reshape(-1, width)
        mixed *= scale

        hidden = _project(mixed, self._value)
        np.tanh(np.add(hidden, own, out=hidden), out=hidden)
        odds = _project(hidden, self._output.T * _BITS_PER_NAT)
        np.exp2(odds, out=odds)
        return states, keys, own, queries, attention, scale, mixed, hidden, odds

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each target class."""
        odds = self._forward(inputs)[-1]
        classes = targets.ravel()
        chosen = odds.take(_flat_indices(odds, classes)) * self._prior[classes]
        return np.log(chosen / (odds @ self._prior)).reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray
    ) -> np.ndarray:
        """The gradient of the ``counted`` targets' summed negative log probability."""
        states, keys, own, queries, attention, scale, mixed, hidden, odds = (
            self._forward(inputs)
        )
        classes = targets.ravel()
        prior = self._prior[:, None]

        # The error of the logits is share * odds * prior; its factors go to the narrow matrices.
        totals = odds @ self._prior
        odds.ravel()[_flat_indices(odds, classes)] -= totals / self._prior[classes]
        share = (counted.ravel() / totals)[:, None]
        shared_hidden = hidden * share
        d_output = prior * _transpose_matmul(shared_hidden, odds).T
        d_sum = _project(odds, prior * self._output)
        d_sum *= share - shared_hidden * hidden

        d_mixed = _project(d_sum, self._value.T)
        d_mixed *= scale
        pull = np.einsum("ij,ij->i", d_mixed, mixed).reshape(*targets.shape, 1)
        d_mixed = d_mixed.reshape(queries.shape)
        d_scores = d_mixed @ keys
        d_scores -= pull
        d_scores *= attention

        d_queries = (d_scores @ states).reshape(own.shape)
        d_own = _project(d_queries, self._query.T)
        d_own += d_sum
        d_states = attention.mT @ d_mixed
        d_states += d_scores.mT @ queries
        d_states[:, self.shape.overlap :] += d_own.reshape(queries.shape)

        d_query = _transpose_matmul(own, d_queries)
        d_value = _transpose_matmul(mixed, d_sum)
        layers = [
            np.zeros_like(self._embedding),
            d_states.sum(0),
            d_query,
            d_value,
            d_output,
        ]
        gradient = np.concatenate(layers)
        pair = np.result_type(d_states, 1j)
        # np.add.at is fast only on flat arrays, and as complex numbers these are half as long.
        places = self._embedding_pairs.take(inputs, axis=0).ravel()
        np.add.at(gradient.view(pair).ravel(), places, d_states.view(pair).ravel())
        return gradient


class RMSProp:
    """Steps against the gradient, each row scaled by the recent size of its own gradient."""

    DECAY = 0.98

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._squares = np.zeros_like(weights[:, 0])
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        self._squares *= self.DECAY
        self._squares += (
            np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1] + 1e-4
        )
        horizon = (1 - self.DECAY**self._steps) / (1 - self.DECAY)
        self._weights -= gradient * (rate * np.sqrt(horizon / self._squares))[:, None]
