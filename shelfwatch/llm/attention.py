"""Forward and backward passes of a small causal self-attention network over batches of token windows.

Each position attends to itself and to earlier positions in its window, using their embeddings and a learned relative
position bias. With a single head, the key projection is folded into the query projection, and the value projection
can be applied after the weighted sum. A class-factored softmax predicts the next token's class and then the token
within that class (Goodman, "Classes for fast maximum entropy training", 2001). This gives an exact distribution over
the vocabulary at a small fraction of the cost of a full softmax. Logits and logarithms use base 2, which is the
cheapest to exponentiate.

Activations have one row per hidden unit and one column per position, with windows concatenated. The hidden size is
small, so rows need to be this long to make full use of SIMD.
"""

import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, pairwise, repeat

import numpy as np

# Padding token id. It is ignored as a target; as an input it maps to the last token in the vocabulary.
PADDING = -1

# Logits are clipped to at most this far below their softmax's maximum, so that exp2 stays within float32 range.
_LOGIT_RANGE = 120.0
# Logits per softmax block, sized to fit in the CPU cache.
_LOGITS_PER_STEP = 1 << 16
# Windows per attention chunk, also sized for the cache. Scoring batches the output softmaxes across many chunks.
_WINDOWS_PER_STEP = 250
# Cache line size in bytes and in columns. SIMD instructions are fastest on cache-line-aligned rows.
_LINE_BYTES, _LINE_COLUMNS = 64, 16
# With a zero Adagrad accumulator, an unseen token's tiny gradient would produce as large an update as any other.
_INITIAL_ACCUMULATOR = 0.1


@dataclass(frozen=True)
class Network:
    """Model weights in one flat ``vector``. Token ids start at 0, and ``class_borders`` splits them into classes."""

    width: int
    window: int
    class_borders: np.ndarray
    vector: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, width: int, window: int, n_classes: int
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution of ``counts``, given in descending order.

        Classes are balanced by the sum of their square-root counts, which minimizes the within-class softmax cost.
        """
        sqrt_counts = np.sqrt(counts)
        classes = (
            (np.cumsum(sqrt_counts) - sqrt_counts) * n_classes // sqrt_counts.sum()
        )
        bounds = np.append(np.flatnonzero(np.diff(classes, prepend=-1)), len(counts))
        class_counts = np.add.reduceat(counts, bounds[:-1])
        n_params = (2 * len(counts) + len(class_counts) + 2 * width) * width + window
        network = cls(width, window, bounds, np.zeros(n_params, np.float32))
        rng = np.random.default_rng(0)
        embeddings, query, value, position_bias, outputs = network.matrices
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        query[:], value[:] = np.eye(width) / width, np.eye(width)[::-1]
        position_bias[:, 0] = -np.arange(window) / window
        outputs[:, -1] = np.log2(
            np.append(
                class_counts / counts.sum(),
                counts / class_counts.repeat(np.diff(bounds)),
            )
        )
        return network

    @property
    def matrices(self) -> list[np.ndarray]:
        """Views into ``vector``: embeddings, query and value projections, relative position biases, output weights.

        The output weights have one row per class, followed by one row per token.
        """
        width = self.width
        shapes = [
            (self.class_borders[-1], width),
            (width, width),
            (width, width),
            (self.window, 1),
            (-1, width),
        ]
        spans = pairwise(
            [0, *accumulate(rows * columns for rows, columns in shapes[:-1]), None]
        )
        return [
            self.vector[start:end].reshape(shape)
            for (start, end), shape in zip(spans, shapes, strict=True)
        ]

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the base-2 log probability of each target, or 0 for padding.

        Each row of ``targets`` holds the next tokens for the trailing positions of the same row of ``inputs``.
        """
        return _compute_with_overflow_fallback(self._log_probabilities, inputs, targets)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> "Network":
        """Return the gradient of the negative sum of ``log_probabilities``, given a target for every position."""
        return replace(
            self,
            vector=_compute_with_overflow_fallback(self._gradient, inputs, targets),
        )

    def initial_squares(self) -> np.ndarray:
        """Return the initial Adagrad accumulators for ``descend``."""
        return np.full(
            sum(map(len, self.matrices)), _INITIAL_ACCUMULATOR, self.vector.dtype
        )

    def descend(self, gradient: "Network", accumulators: np.ndarray, lr: float) -> None:
        """Apply one row-wise Adagrad step in place. ``accumulators`` sums each matrix row's mean squared gradient."""
        # At the full learning rate, the projections would lock in the attention before the embeddings are learned.
        offset = 0
        learning_rates = [lr, lr / self.width, lr / self.width, lr, lr]
        for matrix, grad, matrix_lr in zip(
            self.matrices, gradient.matrices, learning_rates, strict=True
        ):
            accumulator = accumulators[offset : offset + len(matrix)]
            width = matrix.shape[1]
            accumulator += _row_sums(grad * grad) / width
            step_sizes = (
                (matrix_lr / np.sqrt(accumulator)).repeat(width).reshape(matrix.shape)
            )
            matrix -= np.multiply(step_sizes, grad, out=step_sizes)
            offset += len(matrix)

    def _log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, shift: bool
    ) -> np.ndarray:
        (order, blocks), outputs = self._choices(targets), self.matrices[-1]
        chunks = np.split(
            inputs, range(_WINDOWS_PER_STEP, len(inputs), _WINDOWS_PER_STEP)
        )
        hidden = np.concatenate(
            [self._attend(chunk, targets.shape[1], shift)[-1] for chunk in chunks],
            axis=1,
        )
        sorted_hidden = hidden.take(order, axis=1, mode="wrap")
        result = np.zeros(targets.size)
        (numerators, denominators), buffer = (
            np.ones((2, 2, len(order)), hidden.dtype),
            self._room_for_logits(),
        )
        for level, rows, columns, target_indices in blocks:
            exp_logits = _exp_logits(
                _matmul_into(buffer, outputs[rows], sorted_hidden[:, columns]), shift
            )
            exp_logits.take(target_indices, out=numerators[level, columns], mode="wrap")
            np.matmul(self._ones[rows], exp_logits, out=denominators[level, columns])
        log_probs = np.log2(numerators / denominators).sum(axis=0)
        result[order] = log_probs
        return result.reshape(targets.shape)

    def _gradient(
        self, inputs: np.ndarray, targets: np.ndarray, shift: bool
    ) -> np.ndarray:
        gradient = replace(self, vector=np.zeros_like(self.vector))
        by_window = partial(_reshape_by_window, len(inputs))
        _, query, value, *_ = self.matrices
        d_embeddings, d_query, d_value, d_position_bias, d_outputs = gradient.matrices
        keys, queries, attention, scales, context, hidden = self._attend(
            inputs, self.window, shift
        )

        d_residual = self._back_through_outputs(hidden, targets, d_outputs, shift)
        d_residual *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_value[:] = context @ d_residual.T
        # The last row is for the attention normalizer, which the keys' constant unit produced in the forward pass.
        d_sums = self._empty(*keys.shape)
        _project(value, d_residual, d_sums[:-1])
        d_sums[-1] = -_column_sums(np.multiply(d_sums[:-1], context, out=context))
        d_sums *= scales
        d_logits = np.matmul(
            by_window(keys).mT,
            by_window(d_sums * math.log(2)),
            out=self._empty(*attention.shape),
        )
        d_logits *= attention
        d_biases = _column_sums(d_logits.reshape(len(inputs), -1))
        d_position_bias[:, 0] = np.bincount(self._distances.clip(0).ravel(), d_biases)
        d_queries, buffer = hidden, context
        np.matmul(by_window(keys[:-1]), d_logits, out=by_window(d_queries))
        d_query[:] = keys[:-1] @ d_queries.T
        d_residual += _project(query, d_queries, buffer)
        for states, weights in ((d_sums[:-1], attention), (queries, d_logits)):
            np.matmul(by_window(states), weights.mT, out=by_window(buffer))
            d_residual += buffer
        tokens = inputs.ravel().astype(np.intp)
        for d_unit, position_grads in zip(d_embeddings.T, d_residual, strict=True):
            np.add.at(d_unit, tokens, position_grads)
        return gradient.vector

    def _attend(
        self, inputs: np.ndarray, n_queries: int, shift: bool
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass up to the hidden states of each window's last ``n_queries`` positions.

        The attention weights have shape (window, key, query) and stay unnormalized; ``scales`` normalizes the context
        vectors instead. A constant last unit in the keys yields the normalizers in the same matrix product.
        """
        embeddings, query, value, position_bias, _ = self.matrices
        by_window = partial(_reshape_by_window, len(inputs))
        distances = self._distances[:, -n_queries:]
        embedded = embeddings.take(inputs, axis=0)
        keys = self._empty(self.width + 1, inputs.size)
        keys[:-1], keys[-1] = embedded.reshape(-1, self.width).T, 1
        residual = (
            keys[:-1]
            .reshape(self.width, *inputs.shape)[..., -n_queries:]
            .reshape(self.width, -1)
        )
        queries = _project(query.T, residual, self._empty(*residual.shape))
        logits = np.matmul(
            embedded, by_window(queries), out=self._empty(*inputs.shape, n_queries)
        )
        biases = np.where(distances < 0, -np.inf, position_bias.take(distances))
        if shift:
            attention = _exp_logits(logits + biases, shift) * (distances >= 0)
        else:
            attention = np.multiply(
                _exp_logits(logits, shift), np.exp2(biases), out=logits
            )
        sums = self._empty(self.width + 1, residual.shape[1])
        np.matmul(by_window(keys), attention, out=by_window(sums))
        context, scales = sums[:-1], 1 / sums[-1]
        context *= scales
        hidden = _project(value.T, context, self._empty(*residual.shape))
        hidden += residual
        np.tanh(hidden[:-1], out=hidden[:-1])
        # A constant unit provides the output layer's bias term.
        hidden[-1] = 1
        return keys, queries, attention, scales, context, hidden

    def _back_through_outputs(
        self,
        hidden: np.ndarray,
        targets: np.ndarray,
        d_outputs: np.ndarray,
        shift: bool,
    ) -> np.ndarray:
        """Backpropagate through the output layer: accumulate ``d_outputs`` and return the hidden state gradient."""
        (order, blocks), outputs = self._choices(targets), self.matrices[-1]
        sorted_hidden = hidden.take(order, axis=1, mode="wrap")
        d_sorted_hidden = np.zeros((2, self.width, len(order) + 1), hidden.dtype)
        buffer = self._room_for_logits()
        # Apply the softmax normalization to the states, since each column has fewer hidden units than logits.
        denominators = np.ones((2, 1, len(order) + 1), hidden.dtype)
        for level, rows, columns, target_indices in blocks:
            weights = outputs[rows]
            states = sorted_hidden[:, columns]
            d_logits = _exp_logits(_matmul_into(buffer, weights, states), shift)
            buffer[target_indices] -= np.matmul(
                self._ones[rows], d_logits, out=denominators[level, 0, columns]
            )
            d_outputs[rows] += d_logits @ (states / denominators[level, :, columns]).T
            np.matmul(weights.T, d_logits, out=d_sorted_hidden[level, :, columns])
        d_sorted_hidden /= denominators
        # Padding positions map to the extra column, whose gradient is still 0.
        inverse_order = np.full(hidden.shape[1], len(order))
        inverse_order[order] = np.arange(len(order))
        return np.add(*d_sorted_hidden).take(inverse_order, axis=1, mode="wrap")

    def _choices(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, slice, slice, np.ndarray]]]:
        """Return the flat positions of non-padding targets, sorted by class, and the softmax blocks to evaluate.

        Each block holds its level (0 for class, 1 for token), a row slice of the output weights, a slice of the
        sorted positions, and the flat indices of their targets in the block's logits.
        """
        flat_targets = targets.ravel()
        n_classes = len(self.class_borders) - 1
        positions = np.flatnonzero(flat_targets != PADDING)
        classes = self._classes.take(flat_targets.take(positions))
        order = positions.take(classes.argsort(kind="stable"))
        counts = np.bincount(classes, minlength=n_classes)
        labels = np.arange(n_classes).repeat(counts), flat_targets.take(
            order
        ) - self.class_borders[:-1].repeat(counts)
        class_spans = pairwise(accumulate(counts.tolist(), initial=0))
        column_offsets = np.arange(len(order))
        softmaxes = [(0, (0, n_classes), (0, len(order)))]
        softmaxes += zip(
            repeat(1), pairwise((n_classes + self.class_borders).tolist()), class_spans
        )
        blocks = []
        for level, (row_start, row_end), (start, end) in softmaxes:
            n_columns = (
                max(_LOGITS_PER_STEP // (row_end - row_start) // _LINE_COLUMNS, 1)
                * _LINE_COLUMNS
            )
            for block_start in (
                range(start, end, n_columns) if row_end - row_start > 1 else ()
            ):
                block_end = min(block_start + n_columns, end)
                target_indices = labels[level][block_start:block_end] * (
                    block_end - block_start
                )
                target_indices += column_offsets[: block_end - block_start]
                blocks.append(
                    (
                        level,
                        slice(row_start, row_end),
                        slice(block_start, block_end),
                        target_indices,
                    )
                )
        return order, blocks

    def _empty(self, *shape: int) -> np.ndarray:
        """Allocate an uninitialized, cache-line-aligned array."""
        n_bytes = math.prod(shape) * self.vector.itemsize
        buffer = np.empty(n_bytes + _LINE_BYTES, np.uint8)
        return np.ndarray(
            shape, self.vector.dtype, buffer, -buffer.ctypes.data % _LINE_BYTES
        )

    def _room_for_logits(self) -> np.ndarray:
        max_softmax_size = max(
            len(self.class_borders), np.diff(self.class_borders).max()
        )
        return self._empty(max(_LOGITS_PER_STEP, _LINE_COLUMNS * max_softmax_size))

    @cached_property
    def _ones(self) -> np.ndarray:
        """A vector of ones with one entry per row of the output weights."""
        return np.ones(len(self.matrices[-1]), self.vector.dtype)

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_borders) - 1, dtype=np.uint16),
            np.diff(self.class_borders),
        )

    @cached_property
    def _distances(self) -> np.ndarray:
        """Relative positions (query minus key), indexed by key and query."""
        return np.arange(self.window) - np.arange(self.window)[:, None]


def _compute_with_overflow_fallback(
    compute: Callable[..., np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run ``compute`` unshifted, since overflow is rare, and retry with max-shifted logits on a numerical failure."""
    with suppress(FloatingPointError), np.errstate(all="raise", under="ignore"):
        if np.isfinite(result := compute(inputs, targets, shift=False)).all():
            return result
    return compute(inputs, targets, shift=True)


def _exp_logits(logits: np.ndarray, shift: bool) -> np.ndarray:
    """Compute column-wise softmax numerators in place. With ``shift``, subtract each column's maximum first."""
    if shift:
        logits -= logits.max(axis=-2, keepdims=True)
        np.maximum(logits, -_LOGIT_RANGE, out=logits)
    return np.exp2(logits, out=logits)


def _reshape_by_window(n_windows: int, states: np.ndarray) -> np.ndarray:
    """Return a view of ``states`` with shape (window, unit, position)."""
    return states.reshape(len(states), n_windows, -1).swapaxes(0, 1)


def _project(matrix: np.ndarray, states: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ states`` into ``out``, in column chunks small enough to avoid an intermediate copy."""
    chunk_size = _LOGITS_PER_STEP // len(matrix)
    for start in range(0, states.shape[1], chunk_size):
        np.matmul(
            matrix,
            states[:, start : start + chunk_size],
            out=out[:, start : start + chunk_size],
        )
    return out


def _matmul_into(buffer: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.matmul(
        left, right, out=buffer[: len(left) * right.shape[1]].reshape(len(left), -1)
    )


def _column_sums(matrices: np.ndarray) -> np.ndarray:
    return np.ones(matrices.shape[-2], matrices.dtype) @ matrices


def _row_sums(matrices: np.ndarray) -> np.ndarray:
    """Return the row sums of all matrices as one flat array."""
    return matrices.reshape(-1, matrices.shape[-1]) @ np.ones(
        matrices.shape[-1], matrices.dtype
    )
