"""A sequential neural network that stores its weights in one flat vector for Spark to broadcast and average."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.models.features import Scaler
from tallyhouse.models.inference import (
    activation_maps,
    batch_predict,
    classify_with_model,
)
from tallyhouse.models.layers import Arrays, Layer, OptionalRng, Shape

# Weights are broadcast. At this limit, the weights and optimiser state take 400 MB.
MAX_WEIGHTS = 50_000_000


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Network:
    """A network architecture. For a classifier, the last layer outputs one logit per class."""

    input_shape: Shape
    layers: tuple[Layer, ...]

    @property
    def shapes(self) -> list[Shape]:
        """The input shape followed by each layer's output shape."""
        return list(
            accumulate(
                self.layers,
                lambda shape, layer: layer.output_shape(shape),
                initial=self.input_shape,
            )
        )

    @property
    def weight_shapes(self) -> list[list[Shape]]:
        return [
            layer.weight_shapes(shape) for layer, shape in zip(self.layers, self.shapes)
        ]

    @property
    def size(self) -> int:
        """The number of weights."""
        return sum(
            math.prod(shape) for shapes in self.weight_shapes for shape in shapes
        )

    def check_size(self) -> None:
        """Raise ``ValueError`` if the network is too large to broadcast."""
        if self.size > MAX_WEIGHTS:
            raise ValueError(
                f"A network may have at most {MAX_WEIGHTS:,} weights, not {self.size:,}."
            )

    def unpack(self, flat_vector: np.ndarray) -> list[Arrays]:
        """Split a flat vector into per-layer arrays, returned as views."""
        sizes = [math.prod(shape) for shapes in self.weight_shapes for shape in shapes]
        views = iter(np.split(flat_vector, np.cumsum(sizes, dtype=int)))
        return [
            [next(views).reshape(shape) for shape in shapes]
            for shapes in self.weight_shapes
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        flat_weights = np.zeros(self.size, np.float32)
        rng = np.random.default_rng(seed)
        for layer, layer_weights in zip(self.layers, self.unpack(flat_weights)):
            layer.initialise(layer_weights, rng)
        return flat_weights

    def output(self, x: np.ndarray, weights: list[Arrays]) -> np.ndarray:
        """Run a forward pass in inference mode through the first ``len(weights)`` layers."""
        x = x.reshape(-1, *self.input_shape)
        for layer, layer_weights in zip(self.layers, weights):
            x, _ = layer.forward(x, layer_weights, None)
        return x

    def backpropagate(
        self,
        x: np.ndarray,
        labels: np.ndarray,
        weights: list[Arrays],
        gradients: list[Arrays],
        rng: OptionalRng,
    ) -> np.ndarray:
        """Write the batch's mean cross-entropy gradient to ``gradients`` and return the true class probabilities."""
        x = x.reshape(-1, *self.input_shape)
        backward_fns = []
        for layer, layer_weights in zip(self.layers, weights):
            x, backward = layer.forward(x, layer_weights, rng)
            backward_fns.append(backward)
        dy = softmax(x)
        true_class_index = (np.arange(len(labels)), labels)
        true_class_probs = dy[true_class_index]
        dy[true_class_index] -= 1
        dy /= len(labels)
        for layer_index in reversed(range(len(backward_fns))):
            dy = backward_fns[layer_index](dy, gradients[layer_index], layer_index > 0)
        return true_class_probs


@dataclass(frozen=True)
class NetworkModel:
    """A network with its weights and input scaler."""

    network: Network
    weights: np.ndarray
    scaler: Scaler

    def __post_init__(self) -> None:
        self.network.check_size()
        if self.weights.shape != (self.network.size,):
            raise ValueError(
                f"The network has {self.network.size:,} weights, not {self.weights.shape}."
            )

    def _loader(self, df: DataFrame, layer_index: int, postprocess):
        """Build a ``load_model`` callback for a layer's output. The required weights are broadcast once per executor."""
        depth = range(len(self.network.layers))[layer_index] + 1
        scaler = self.scaler
        network = Network(self.network.input_shape, self.network.layers[:depth])
        broadcast_weights = df.sparkSession.sparkContext.broadcast(
            self.weights[: network.size]
        )

        def load_model():
            flat_weights = broadcast_weights.value
            weights = network.unpack(flat_weights)

            def predict(x: np.ndarray) -> np.ndarray:
                return postprocess(
                    network.output(
                        scaler.apply(x.reshape(len(x), -1)).astype(flat_weights.dtype),
                        weights,
                    )
                )

            return predict

        return load_model

    def transform(self, df: DataFrame, input_col: str = "features") -> DataFrame:
        """Add the class ``probabilities`` and ``prediction`` columns."""
        load_model = self._loader(
            df, -1, lambda logits: softmax(logits.astype(np.float64))
        )
        return classify_with_model(df, load_model, input_col, self.network.input_shape)

    def extract(
        self,
        df: DataFrame,
        input_col: str,
        layer_index: int,
        output_col: str = "features",
    ) -> DataFrame:
        """Add the flattened output of a hidden layer as a column. ``layer_index`` is zero-based."""
        load_model = self._loader(df, layer_index, np.asarray)
        return df.withColumn(
            output_col,
            batch_predict(load_model, input_col, self.network.input_shape, "float"),
        )

    def feature_maps(
        self, df: DataFrame, input_col: str, layer_index: int
    ) -> DataFrame:
        """Return a hidden layer's ``activations``, with one row per image and ``channel``."""
        return activation_maps(
            df,
            self._loader(df, layer_index, np.asarray),
            input_col,
            self.network.input_shape,
        )
