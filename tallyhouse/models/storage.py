"""Save and load fitted models on any file system that Spark supports.

Linear models and networks are stored as a single-row Parquet table of JSON metadata and arrays. Nothing is
pickled, so loading a model never executes code from it. MLlib models, and each group of a large forest, use
MLlib's native format. Forests trained by subtrees are stored as a Parquet table with one row per tree.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallyhouse.models.estimators import EstimatorModel
from tallyhouse.models.features import Encoder, Scaler
from tallyhouse.models.forest import GROUP_PREFIX, GroupedForest
from tallyhouse.models.layers import BatchNorm, Conv, Dense, Dropout, MaxPool
from tallyhouse.models.linear import Design, LinearModel
from tallyhouse.models.network import Network, NetworkModel
from tallyhouse.models.subtrees import EDGES_FOLDER, TableForest
from tallyhouse.sinks.folders import contains

Model = LinearModel | NetworkModel | EstimatorModel | GroupedForest | TableForest

LAYER_TYPES = {
    layer.__name__: layer for layer in (Dense, Conv, MaxPool, Dropout, BatchNorm)
}


def _model_metadata(model: LinearModel | NetworkModel) -> dict:
    if isinstance(model, LinearModel):
        return {
            "kind": "linear",
            **asdict(model.design.encoder),
            "label": model.design.label,
            "bias": model.bias,
        }
    layers = [(type(layer).__name__, asdict(layer)) for layer in model.network.layers]
    return {
        "kind": "network",
        "input_shape": model.network.input_shape,
        "layers": layers,
    }


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model with everything needed for scoring. Fail without writing if ``path`` already exists."""
    if isinstance(model, EstimatorModel):
        PipelineModel(
            [model.scaling, model.model] if model.scaling else [model.model]
        ).save(path)
        return
    if isinstance(model, GroupedForest):
        GroupedForest.store(spark, model.groups(), path)
        return
    if isinstance(model, TableForest):
        model.save(path)
        return
    row = {
        "description": [json.dumps(_model_metadata(model))],
        "mean": [model.scaler.mean],
        "deviation": [model.scaler.deviation],
        "weights": [model.weights],
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path, mode="errorifexists")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model that ``save_model`` wrote to ``path``."""
    if contains(spark, path, "stages"):
        return EstimatorModel(*reversed(PipelineModel.load(path).stages))
    if contains(spark, path, f"{GROUP_PREFIX}*"):
        return GroupedForest(spark, path)
    if contains(spark, path, EDGES_FOLDER):
        return TableForest.load(spark, path)
    row = spark.read.parquet(path).limit(1).toArrow()
    mean, deviation, weights = (
        np.array(row[name][0].values) for name in ("mean", "deviation", "weights")
    )
    metadata = json.loads(row["description"][0].as_py())
    scaler = Scaler(mean, deviation)
    if metadata["kind"] == "linear":
        encoder = Encoder(
            tuple(metadata["numeric"]),
            {name: tuple(levels) for name, levels in metadata["levels"].items()},
        )
        return LinearModel(
            Design(encoder, metadata["label"]), scaler, weights, metadata["bias"]
        )
    layers = tuple(
        LAYER_TYPES[name](**settings) for name, settings in metadata["layers"]
    )
    return NetworkModel(
        Network(tuple(metadata["input_shape"]), layers), weights, scaler
    )
