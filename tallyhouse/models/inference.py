"""Batch inference on a DataFrame with any model that maps a batch of NumPy inputs to a batch of outputs.

``load_model`` runs once per task and returns the predict function, so it can open an ONNX session or
any other resource that cannot be pickled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import argmax
from tallyhouse.operators.partials import as_matrix

ModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]

INFERENCE_BATCH_SIZE = 64
_NUMPY_TYPES = {"float": np.float32, "double": np.float64}


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column, with one level of list nesting per axis after the first."""
    column = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, length, dtype=np.int32), column
        )
    return column


def _apply_model(
    load_model: ModelLoader,
    column: str,
    shape: tuple[int, ...],
    postprocess: Callable,
    return_type: str,
) -> Column:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        for batch in batches:
            for start in range(0, len(batch), INFERENCE_BATCH_SIZE):
                rows = batch.slice(start, INFERENCE_BATCH_SIZE)
                yield _to_nested_list_array(
                    postprocess(
                        np.asarray(predict(as_matrix(rows).reshape(len(rows), *shape)))
                    )
                )

    return F.arrow_udf(score, return_type)(column)


def batch_predict(
    load_model: ModelLoader,
    column: str,
    shape: tuple[int, ...],
    element_type: str = "double",
) -> Column:
    """Reshape each row's array to ``shape``, apply the model and return its flattened output."""
    dtype = _NUMPY_TYPES[element_type]
    return _apply_model(
        load_model,
        column,
        shape,
        lambda y: y.reshape(len(y), -1).astype(dtype),
        f"array<{element_type}>",
    )


def classify_with_model(
    df: DataFrame, load_model: ModelLoader, column: str, shape: tuple[int, ...]
) -> DataFrame:
    """Add a classifier's ``probabilities`` and their argmax as ``prediction``. Ties go to the first class."""
    scored_df = df.withColumn("probabilities", batch_predict(load_model, column, shape))
    return scored_df.withColumn("prediction", argmax("probabilities"))


def activation_maps(
    df: DataFrame, load_model: ModelLoader, column: str, shape: tuple[int, ...]
) -> DataFrame:
    """Explode the model's height x width x channels output into one row per ``channel``, dropping the image column.

    ``activations`` holds each channel's values in row-major order.
    """

    def flatten_per_channel(feature_maps: np.ndarray) -> np.ndarray:
        return (
            np.moveaxis(feature_maps, -1, 1)
            .reshape(len(feature_maps), feature_maps.shape[-1], -1)
            .astype(np.float32)
        )

    feature_maps = _apply_model(
        load_model, column, shape, flatten_per_channel, "array<array<float>>"
    )
    return df.select(
        "*", F.posexplode(feature_maps).alias("channel", "activations")
    ).drop(column)
