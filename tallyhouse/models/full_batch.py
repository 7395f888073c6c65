"""Full-batch training of multiple perceptrons in shared passes over one cached copy of the examples.

Examples are packed into blocks in their original dtype. In each pass, every task computes the loss and gradient of
all models on its blocks in single precision, and Spark sums the results. The weight layout and the optimiser both
match MLlib: L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006, 3.5 and 7.4).

Each optimiser is a generator that yields weights and receives their loss and gradient, so several can share a pass.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.features import Scaler
from tallyhouse.models.network import softmax
from tallyhouse.operators.blocks import (
    BLOCK_SCHEMA,
    serialise_blocks,
    deserialise_blocks,
)
from tallyhouse.operators.partials import add_up, as_matrix, reduce_partitions
from tallyhouse.runtime import cached

# Blocks are sized to roughly the row or value limit, whichever is tighter, and processed in chunks that fit in CPU cache.
BLOCK_ROWS = 8_000
BLOCK_VALUES = 1_000_000
STEP_ROWS = 2_000

# Approximate maximum number of blocks per task.
BLOCKS_PER_TASK = 64

# Maximum combined weight count for models that share a pass.
WEIGHTS_PER_PASS = 2_000_000

# Matrix multiplication is much faster when a layer's input width is a multiple of this.
_ALIGNMENT = 8

_CORRECTIONS, _TRIALS = 10, 10
_DECREASE = 1e-4
_CURVATURE = 0.9
_TOLERANCE = 1e-6


class Objective(NamedTuple):
    """The mean cross-entropy of a perceptron on the scaled examples, excluding the held-out fold."""

    layers: tuple[int, ...]
    scaler: Scaler
    held_out: int | None


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def _cubic_interpolate(point: _LineSearchPoint, other: _LineSearchPoint) -> float:
    """Return the step size that minimises the cubic through two points, clamped away from both endpoints."""
    left, right = sorted((point, other), key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope + 3 * (left.loss - right.loss) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2 or math.inf)
    return right.step - width * min(max(fraction, 0.1), 0.9)


def _line_search(
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> Generator:
    """Return a point that satisfies the strong Wolfe conditions, or None if the search fails."""
    low, high = start, None
    for _ in range(2 * _TRIALS):
        loss, gradient = yield weights + step_size * direction
        trial = _LineSearchPoint(step_size, loss, gradient @ direction, gradient)
        if not math.isfinite(loss):
            step_size /= 2
            continue
        if loss > start.loss + _DECREASE * step_size * start.slope or loss >= low.loss:
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(start.slope):
            return trial
        else:
            overshot = trial.slope * (high.step - low.step if high else 1) >= 0
            low, high = trial, low if overshot else high
        step_size = _cubic_interpolate(low, high) if high else 1.5 * step_size
    return None


def minimise(
    weights: np.ndarray,
    max_iter: int,
    initial_eval: tuple[float, np.ndarray] | None = None,
) -> Generator:
    """Run up to ``max_iter`` L-BFGS iterations; return the weights, initial and per-step losses, and last gradient.

    Pass the initial loss and gradient as ``initial_eval`` to skip the first evaluation.
    """
    loss, gradient = initial_eval or (yield weights)
    losses = [loss]
    history = deque(maxlen=_CORRECTIONS)
    while len(losses) <= max_iter and np.linalg.norm(gradient) > max(
        _TOLERANCE * losses[-1], 1e-8
    ):
        direction, alphas = -gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            weight_delta, grad_delta = history[-1]
            direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
        for weight_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
            ) * weight_delta
        start = _LineSearchPoint(0.0, losses[-1], gradient @ direction, gradient)
        accepted = yield from _line_search(
            weights, direction, start, 1.0 if history else 1 / np.linalg.norm(direction)
        )
        if not accepted:
            break
        history.append((accepted.step * direction, accepted.gradient - gradient))
        weights = weights + accepted.step * direction
        gradient = accepted.gradient
        losses.append(accepted.loss)
    return weights, losses, gradient


class _BufferPool:
    """Named buffers reused by all models in a task so that they stay in CPU cache."""

    def __init__(self) -> None:
        self.flat: dict[Hashable, np.ndarray] = {}

    def array(self, name: Hashable, units: int, num_examples: int) -> np.ndarray:
        if len(self.flat.get(name, ())) < units * num_examples:
            self.flat[name] = np.empty(units * num_examples, np.float32)
        return self.flat[name][: units * num_examples].reshape(units, num_examples)

    def layer_input(self, depth: int, units: int, num_examples: int) -> np.ndarray:
        """Return a buffer of ``units`` rows followed by rows of ones: one for the bias, the rest for padding."""
        buffer = self.array(depth, _aligned_width(units + 1), num_examples)
        buffer[units:] = 1
        return buffer


def _aligned_width(width: int) -> int:
    return _ALIGNMENT * math.ceil(width / _ALIGNMENT)


def _unpack_layer_weights(
    layers: Sequence[int], weights: np.ndarray
) -> list[np.ndarray]:
    """Split flat weights into per-layer matrices, with one row per unit and the bias in the last column."""
    offsets = np.cumsum([(inputs + 1) * units for inputs, units in pairwise(layers)])
    return [
        flat.reshape(-1, units).T
        for flat, units in zip(np.split(weights, offsets[:-1]), layers[1:])
    ]


class _GradientAccumulator:
    """Accumulates one model's loss and gradient within a task.

    Uses sigmoid(z) = (1 + tanh(z / 2)) / 2 with the constants folded into the weights. Each layer's input ends with a
    row of ones for the bias, so a layer needs only one matmul and one tanh. Examples are stored as columns.

    Logits are relative to the first class and errors sum to 0 across classes, so that class's products are skipped.
    """

    def __init__(self, layers: tuple[int, ...], weights: np.ndarray) -> None:
        self.kernels, self.rows, self.loss = [], 0, 0.0
        for depth, kernel in enumerate(_unpack_layer_weights(layers, weights)):
            kernel = kernel / 2 if depth < len(layers) - 2 else kernel - kernel[0]
            if depth:
                kernel[:, :-1] /= 2
                kernel[:, -1] += kernel[:, :-1].sum(axis=1)
            self.kernels.append(np.ascontiguousarray(kernel, np.float32))
        self.sums = [
            np.zeros((units, _aligned_width(inputs + 1)))
            for inputs, units in pairwise(layers)
        ]

    def add(self, x: np.ndarray, targets: np.ndarray, space: _BufferPool) -> None:
        """Accumulate the loss and gradient for a chunk. ``targets`` is one-hot encoded, with one row per class."""
        inputs, (*hidden_kernels, output_kernel), num_examples = (
            [x],
            self.kernels,
            x.shape[1],
        )
        for depth, kernel in enumerate(hidden_kernels):
            inputs.append(space.layer_input(depth + 1, len(kernel), num_examples))
            y = inputs[-1][: len(kernel)]
            np.tanh(np.matmul(kernel, inputs[depth][: kernel.shape[1]], out=y), out=y)
        error = np.zeros_like(targets)
        np.matmul(
            output_kernel[1:], inputs[-1][: output_kernel.shape[1]], out=error[1:]
        )
        error -= error.max(axis=0)
        target_logits = (error * targets).sum(axis=0)
        sum_exp = np.exp(np.maximum(error, -40, out=error), out=error).sum(axis=0)
        error /= sum_exp
        error -= targets
        self.rows += num_examples
        self.loss += (np.log(sum_exp) - target_logits).sum(dtype=np.float64)
        self.sums[-1][1:] += error[1:] @ inputs[-1].T
        for depth in reversed(range(len(hidden_kernels))):
            y = inputs[depth + 1][: len(hidden_kernels[depth])]
            upstream_grad = np.matmul(
                self.kernels[depth + 1][:, :-1].T,
                error,
                out=space.array("error", *y.shape),
            )
            error = np.multiply(
                np.subtract(1, np.square(y, out=y), out=y), upstream_grad, out=y
            )
            self.sums[depth] += error @ inputs[depth].T

    def totals(self) -> tuple:
        """Return the row count, the total loss and its gradient with respect to the original weights."""
        layer_grads = [
            sums[:, : kernel.shape[1]] for sums, kernel in zip(self.sums, self.kernels)
        ]
        layer_grads[-1][0] = -layer_grads[-1][1:].sum(axis=0)
        for sums in layer_grads[1:]:
            sums[:, :-1] = (sums[:, :-1] + sums[:, -1:]) / 2
        layer_grads = [*[sums / 2 for sums in layer_grads[:-1]], layer_grads[-1]]
        return (
            self.rows,
            self.loss,
            np.concatenate([sums.T.ravel() for sums in layer_grads]),
        )


def _scale_features(
    features: np.ndarray, scaler: Scaler, space: _BufferPool
) -> np.ndarray:
    x = space.layer_input(0, *features.shape)
    centred = features - scaler.mean[:, None] if scaler.mean.any() else features
    np.multiply(
        centred,
        scaler.factor[:, None].astype(np.result_type(centred, x)),
        out=x[: len(features)],
    )
    return x


def _one_pass(
    blocks: DataFrame, tasks: int, points: Sequence[tuple[Objective, np.ndarray]]
) -> list[tuple]:
    """Evaluate the loss and gradient of each objective at its weights in a single pass."""
    objectives, weight_vectors = zip(*points)
    broadcast_weights = blocks.sparkSession.sparkContext.broadcast(weight_vectors)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> list[tuple[int, tuple]]:
        fits = [
            (obj, _GradientAccumulator(obj.layers, weights))
            for obj, weights in zip(objectives, broadcast_weights.value)
        ]
        buffer_pool = _BufferPool()
        classes = np.arange(objectives[0].layers[-1])[:, None]
        for _, fold, chunks in deserialise_blocks(batches):
            for features, labels in chunks:
                targets = (labels == classes).astype(np.float32)
                current_scaler = None
                for (_, scaler, held_out), accumulator in fits:
                    if held_out != fold:
                        if scaler is not current_scaler:
                            x = _scale_features(features, scaler, buffer_pool)
                            current_scaler = scaler
                        accumulator.add(x, targets, buffer_pool)
        return [
            (
                0,
                tuple(
                    total for _, accumulator in fits for total in accumulator.totals()
                ),
            )
        ]

    try:
        size_bytes = sum(weights.nbytes for weights in weight_vectors)
        sums = reduce_partitions(
            blocks, aggregate_partition, add_up, tasks, size_bytes, repeated=True
        )[0]
    finally:
        broadcast_weights.destroy()
    return [
        (float(loss / count), gradient / count)
        for count, loss, gradient in zip(sums[::3], sums[1::3], sums[2::3])
    ]


def _build_fold_blocks(
    examples: DataFrame, blocks_per_fold: int, tasks: int, classes: int
) -> DataFrame:
    """Pack the examples into single-fold blocks, using the fold as each block's part."""

    def pack_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        (fold, block_index), rows = (value.as_py() for value in key), rows.sort_by("id")
        features = as_matrix(rows["features"].combine_chunks())
        labels = rows["label"].to_numpy()
        if not (np.isfinite(features).all() and np.isin(labels, range(classes)).all()):
            raise ValueError(
                f"Features must be finite, and labels from 0 to {classes - 1}."
            )
        chunks = zip(
            *[
                np.split(array, range(STEP_ROWS, len(rows), STEP_ROWS))
                for array in (features, labels)
            ]
        )
        payload = [(np.ascontiguousarray(x.T), y.astype(np.int32)) for x, y in chunks]
        return pa.Table.from_batches(
            serialise_blocks([(fold * blocks_per_fold + block_index, fold, payload)])
        )

    bucketed_df = examples.withColumn(
        "number", F.pmod(F.xxhash64("id"), F.lit(blocks_per_fold))
    )
    blocks = bucketed_df.groupBy("fold", "number").applyInArrow(
        pack_block, BLOCK_SCHEMA
    )
    return blocks.repartitionById(tasks, F.pmod("key", F.lit(tasks)).cast("int"))


def run_optimisers(
    examples: DataFrame, rows: int, fits: Sequence[tuple[Objective, Generator]]
) -> list:
    """Run each optimiser on its objective over ``rows`` examples with a ``fold`` column; return results in order."""
    layers = fits[0][0].layers
    num_folds = len({objective.held_out for objective, _ in fits})
    blocks_per_fold = math.ceil(
        rows / num_folds / min(BLOCK_ROWS, BLOCK_VALUES / layers[0])
    )
    cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks = min(
        num_folds * blocks_per_fold,
        cores * math.ceil(num_folds * blocks_per_fold / (cores * BLOCKS_PER_TASK)),
    )
    pending = {index: next(optimiser) for index, (_, optimiser) in enumerate(fits)}
    results = {}
    with cached(
        _build_fold_blocks(
            examples.select("id", "features", "label", "fold"),
            blocks_per_fold,
            tasks,
            layers[-1],
        )
    ) as blocks:
        while pending:
            cumulative_sizes = np.cumsum([weights.size for weights in pending.values()])
            indices = list(pending)[
                : max(np.count_nonzero(cumulative_sizes <= WEIGHTS_PER_PASS), 1)
            ]
            for index, evaluation in zip(
                indices,
                _one_pass(blocks, tasks, [(fits[i][0], pending[i]) for i in indices]),
            ):
                try:
                    pending[index] = fits[index][1].send(evaluation)
                except StopIteration as stop:
                    results[index] = stop.value
                    del pending[index]
    return [results[index] for index in range(len(fits))]


def probabilities(
    layers: Sequence[int], weights: np.ndarray, scaled: np.ndarray
) -> np.ndarray:
    """Compute class probabilities for each row of scaled features in double precision, matching MLlib."""
    *hidden_kernels, output_kernel = _unpack_layer_weights(layers, weights)
    for kernel in hidden_kernels:
        with np.errstate(over="ignore"):
            scaled = 1 / (1 + np.exp(scaled @ -kernel[:, :-1].T - kernel[:, -1]))
    return softmax(scaled @ output_kernel[:, :-1].T + output_kernel[:, -1])
