"""Forward and backward passes for five layer types, run on one mini-batch within a task.

Images have shape ``(batch, height, width, channels)``. A layer's ``forward`` returns its output and a backward
function that takes the output gradient, writes the weight gradients in place and returns the input gradient.
``rng`` is a random generator during training and ``None`` during inference.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Shape = tuple[int, ...]
Arrays = list[np.ndarray]
OptionalRng = np.random.Generator | None
ForwardResult = tuple[
    np.ndarray, Callable[[np.ndarray, Arrays, bool], np.ndarray | None]
]


class Layer:
    """Base class for layers. By default, a layer preserves its input shape and has no weights."""

    def output_shape(self, shape: Shape) -> Shape:
        return shape

    def weight_shapes(self, shape: Shape) -> list[Shape]:
        return []

    def initialise(self, weights: Arrays, rng: np.random.Generator) -> None:
        """Initialise zeroed weights in place. The kernel uses He initialisation (He et al., 2015); the bias stays 0."""
        if weights:
            kernel = weights[0]
            kernel[...] = rng.standard_normal(kernel.shape, np.float32) * math.sqrt(
                2 / kernel[..., 0].size
            )

    def forward(
        self, x: np.ndarray, weights: Arrays, rng: OptionalRng
    ) -> ForwardResult:
        raise NotImplementedError


def _affine_forward(
    x: np.ndarray, weights: Arrays, relu: bool
) -> tuple[np.ndarray, Callable]:
    """Compute ``x @ kernel + bias`` with optional ReLU. The backward function returns the pre-activation gradient."""
    kernel, bias = weights
    y = x @ kernel.reshape(-1, bias.size)
    y += bias
    if relu:
        np.maximum(y, 0, out=y)

    def backward(dy: np.ndarray, gradients: Arrays) -> np.ndarray:
        dy = dy.reshape(y.shape) * (y > 0) if relu else dy.reshape(y.shape)
        np.matmul(x.T, dy, out=gradients[0].reshape(-1, bias.size))
        dy.sum(axis=0, out=gradients[1])
        return dy

    return y, backward


@dataclass(frozen=True)
class Dense(Layer):
    """A fully connected layer over its flattened input."""

    units: int
    relu: bool = True

    def output_shape(self, shape: Shape) -> Shape:
        return (self.units,)

    def weight_shapes(self, shape: Shape) -> list[Shape]:
        return [(math.prod(shape), self.units), (self.units,)]

    def forward(
        self, x: np.ndarray, weights: Arrays, rng: OptionalRng
    ) -> ForwardResult:
        y, affine_backward = _affine_forward(x.reshape(len(x), -1), weights, self.relu)

        def backward(
            dy: np.ndarray, gradients: Arrays, needs_input_grad: bool
        ) -> np.ndarray | None:
            dy = affine_backward(dy, gradients)
            return (dy @ weights[0].T).reshape(x.shape) if needs_input_grad else None

        return y, backward


class _SlidingWindowLayer(Layer):
    """Base class for layers that slide a square window of ``size`` by ``stride``. ``padded`` enables SAME padding."""

    size: int
    stride: int
    padded: bool

    def _grid(self, shape: Shape) -> Shape:
        min_input_size = 1 if self.padded else self.size
        output_dims = tuple(
            (dim - min_input_size) // self.stride + 1 for dim in shape[:2]
        )
        if min(output_dims) < 1:
            raise ValueError(f"{self} does not fit an input of shape {shape}.")
        return output_dims

    def _frame(
        self, x: np.ndarray, fill_value: float
    ) -> tuple[np.ndarray, tuple, list[tuple]]:
        """Return the padded input, the slice that removes the padding, and a strided slice per window offset."""
        output_dims = self._grid(x.shape[1:])
        spans = [(steps - 1) * self.stride + 1 for steps in output_dims]
        padding = [
            max(span + self.size - 1 - dim, 0) for span, dim in zip(spans, x.shape[1:])
        ]
        unpad_slice = (
            slice(None),
            *[slice(n // 2, n // 2 + dim) for n, dim in zip(padding, x.shape[1:])],
        )
        if any(padding):
            x = np.pad(
                x,
                [(0, 0), *[(n // 2, n - n // 2) for n in padding], (0, 0)],
                constant_values=fill_value,
            )
        offsets = np.ndindex(self.size, self.size)
        return (
            x,
            unpad_slice,
            [
                np.s_[:, r : r + spans[0] : self.stride, c : c + spans[1] : self.stride]
                for r, c in offsets
            ],
        )


@dataclass(frozen=True)
class Conv(_SlidingWindowLayer):
    """2D convolution (cross-correlation) with square filters, followed by ReLU."""

    filters: int
    size: int
    stride: int = 1
    padded: bool = False

    def output_shape(self, shape: Shape) -> Shape:
        return (*self._grid(shape), self.filters)

    def weight_shapes(self, shape: Shape) -> list[Shape]:
        return [(self.size, self.size, shape[-1], self.filters), (self.filters,)]

    def forward(
        self, x: np.ndarray, weights: Arrays, rng: OptionalRng
    ) -> ForwardResult:
        x_padded, unpad_slice, offset_slices = self._frame(x, 0.0)
        windows = sliding_window_view(x_padded, (self.size, self.size), axis=(1, 2))[
            :, :: self.stride, :: self.stride
        ]
        grid_shape = windows.shape[:3]
        y, affine_backward = _affine_forward(
            np.moveaxis(windows, 3, -1).reshape(math.prod(grid_shape), -1),
            weights,
            True,
        )

        def backward(
            dy: np.ndarray, gradients: Arrays, needs_input_grad: bool
        ) -> np.ndarray | None:
            dy = affine_backward(dy, gradients)
            if not needs_input_grad:
                return None
            dx = np.zeros_like(x_padded)
            for offset_slice, kernel in zip(
                offset_slices, weights[0].reshape(len(offset_slices), -1, self.filters)
            ):
                dx[offset_slice] += (dy @ kernel.T).reshape(*grid_shape, -1)
            return dx[unpad_slice]

        return y.reshape(*grid_shape, self.filters), backward


@dataclass(frozen=True)
class MaxPool(_SlidingWindowLayer):
    """2D max pooling, applied per channel."""

    size: int = 2
    stride: int = 2
    padded: bool = False

    def output_shape(self, shape: Shape) -> Shape:
        return (*self._grid(shape), shape[-1])

    def forward(
        self, x: np.ndarray, weights: Arrays, rng: OptionalRng
    ) -> ForwardResult:
        x_padded, unpad_slice, offset_slices = self._frame(x, -np.inf)
        y = reduce(
            np.maximum, (x_padded[offset_slice] for offset_slice in offset_slices)
        )

        def backward(
            dy: np.ndarray, gradients: Arrays, needs_input_grad: bool
        ) -> np.ndarray:
            dx = np.zeros_like(x_padded)
            remaining_grad = dy.copy()
            for offset_slice in offset_slices:
                routed_grad = remaining_grad * (x_padded[offset_slice] == y)
                dx[offset_slice] += routed_grad
                remaining_grad -= routed_grad
            return dx[unpad_slice]

        return y, backward


@dataclass(frozen=True)
class Dropout(Layer):
    """Inverted dropout: during training, zeroes each input with probability ``rate`` and rescales the rest."""

    rate: float

    def forward(
        self, x: np.ndarray, weights: Arrays, rng: OptionalRng
    ) -> ForwardResult:
        mask = (
            (rng.random(x.shape, np.float32) >= self.rate) / x.dtype.type(1 - self.rate)
            if rng
            else 1
        )
        return x * mask, lambda dy, gradients, needs_input_grad: dy * mask


@dataclass(frozen=True)
class BatchNorm(Layer):
    """Per-channel batch normalisation. The running mean and variance are non-trainable weights."""

    memory: float = 0.9
    epsilon: float = 1e-3

    def weight_shapes(self, shape: Shape) -> list[Shape]:
        return [shape[-1:]] * 4

    def initialise(self, weights: Arrays, rng: np.random.Generator) -> None:
        gamma, _, _, running_variance = weights
        gamma[...] = running_variance[...] = 1

    def forward(
        self, x: np.ndarray, weights: Arrays, rng: OptionalRng
    ) -> ForwardResult:
        gamma, beta, mean, variance = weights
        axes = tuple(range(x.ndim - 1))
        if rng:
            running_mean = mean
            running_variance = variance
            mean = x.mean(axes)
            variance = x.var(axes)
            running_mean += (1 - self.memory) * (mean - running_mean)
            running_variance += (1 - self.memory) * (variance - running_variance)
        inv_std = 1 / np.sqrt(variance + self.epsilon)
        x_hat = (x - mean) * inv_std

        def backward(
            dy: np.ndarray, gradients: Arrays, needs_input_grad: bool
        ) -> np.ndarray:
            gradients[0][...], gradients[1][...] = (dy * x_hat).sum(axes), dy.sum(axes)
            return (
                gamma
                * inv_std
                * (dy - (gradients[1] + x_hat * gradients[0]) / (x.size // gamma.size))
            )

        return x_hat * gamma + beta, backward
