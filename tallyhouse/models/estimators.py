"""Shared helpers for MLlib classifiers: partitioning training data and applying fitted models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import argmax
from tallyhouse.models.metrics import accuracy, log_loss
from tallyhouse.models.training import Score

MIN_TASKS = 4

# Input and output columns of a model's scaling transformer.
UNSCALED, SCALED = "_unscaled", "_vector"


def _to_vector(column: str) -> Column:
    return array_to_vector(F.col(column).cast("array<double>"))


def as_vectors(examples: DataFrame, output_col: str = "features") -> DataFrame:
    """Select the features as an MLlib vector, along with the label."""
    return examples.select(_to_vector("features").alias(output_col), "label")


def laid_out(
    examples: DataFrame, num_partitions: float, output_col: str = "features"
) -> DataFrame:
    """Return feature vectors and labels, hash-partitioned by ID and sorted within each partition.

    MLlib resamples, selects bins and builds blocks per partition, so the partitioning must depend only on
    the data, never on the file layout or the cluster.
    """
    partitioned_df = examples.select("id", "features", "label").repartition(
        max(math.ceil(num_partitions), MIN_TASKS), "id"
    )
    return as_vectors(partitioned_df.sortWithinPartitions("id"), output_col)


def get_param(
    estimator: Estimator, name: str, default: int | None = None
) -> int | None:
    """Return the value of an estimator parameter, or ``default`` if there is no such parameter."""
    return estimator.getOrDefault(name) if estimator.hasParam(name) else default


@dataclass(frozen=True)
class EstimatorModel:
    """Wraps a fitted MLlib classifier and optional input scaler to accept and return array columns."""

    model: Model
    scaling: Transformer | None = None

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Add per-class ``probabilities`` and ``prediction`` columns."""
        model = self.model
        vectors_df = df.withColumn(
            UNSCALED if self.scaling else SCALED, _to_vector(column)
        )
        param_map = {
            model.featuresCol: SCALED,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        scored_df = model.transform(
            self.scaling.transform(vectors_df) if self.scaling else vectors_df,
            param_map,
        )
        scored_df = scored_df.select(
            *df.columns,
            vector_to_array(model.getProbabilityCol()).alias("probabilities"),
        )
        return scored_df.withColumn("prediction", argmax("probabilities"))


def score_models(models: Sequence[EstimatorModel], examples: DataFrame) -> list[Score]:
    """Compute each model's log loss and accuracy in a single pass over the examples."""
    scored_df, metric_exprs = examples.select("features", "label"), []
    for index, model in enumerate(models):
        aliases = {name: f"{name}_{index}" for name in ("probabilities", "prediction")}
        scored_df = model.transform(scored_df).withColumnsRenamed(aliases)
        metric_exprs.append(
            F.struct(
                F.count("*"),
                log_loss("label", aliases["probabilities"]),
                accuracy("label", aliases["prediction"]),
            )
        )
    return (
        [Score(*metrics) for metrics in scored_df.agg(*metric_exprs).first()]
        if metric_exprs
        else []
    )
