"""Distributed training of dense networks with MLlib's multilayer perceptron.

Each epoch is one full-batch L-BFGS step. Each task computes the gradient for its partition, and Spark sums the
gradients with a tree aggregation. A larger table therefore needs more tasks, but no more jobs per epoch.

Training runs in checkpoint intervals ("legs"), each warm-started from the previous checkpoint's weights. Early
stopping is evaluated at each checkpoint, and the checkpoint models provide the points of a learning curve.

MLlib caches a copy of the data, as doubles, for every fit. Large datasets therefore run the same steps through
``full_batch``, where all folds and candidates share one compact copy and each pass over it. Both return MLlib models.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Generator, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import argmax
from tallyhouse.models.estimators import (
    SCALED,
    UNSCALED,
    EstimatorModel,
    as_vectors,
    laid_out,
    score_models,
)
from tallyhouse.models.features import Scaler
from tallyhouse.models.full_batch import (
    STEP_ROWS,
    Objective,
    minimise,
    run_optimisers,
    probabilities,
)
from tallyhouse.models.metrics import accuracy, log_loss
from tallyhouse.models.training import Measurement, Score, Trained
from tallyhouse.operators.partials import as_matrix
from tallyhouse.operators.sampling import NO_FOLD
from tallyhouse.runtime import cached, run_concurrently, create_small_df

log = logging.getLogger(__name__)

# Target number of feature values (rows x features) per task.
VALUES_PER_TASK = 2_000_000

# Datasets with at most this many rows are trained directly with MLlib.
MLLIB_ROWS = 50_000

# The weights are broadcast every epoch, and L-BFGS keeps twenty vectors of the same size.
MAX_WEIGHTS = 5_000_000

# Number of epochs over which loss improvement is measured for early stopping.
PROGRESS_EPOCHS = 10

# The checkpoint models of a training run, keyed by the number of completed epochs.
Checkpoints = dict[int, EstimatorModel]


@dataclass(frozen=True)
class Perceptron:
    """Multilayer perceptron settings. ``layers`` gives the input, hidden (sigmoid) and output layer sizes.

    Inputs are divided by ``input_divisor`` if it is set, and otherwise z-scored using training set statistics.

    Training stops before ``max_epochs``, but not before ``min_epochs``, if the loss improved by less than
    ``tolerance`` plus 2 / sqrt(rows) over the ten epochs before a checkpoint. That is about twice the sampling
    error of the loss, so further training would mostly overfit.
    """

    layers: tuple[int, ...]
    max_epochs: int = 1500
    input_divisor: float | None = None
    epochs_per_leg: int = 30
    min_epochs: int = 1
    tolerance: float = 0.002
    seed: int = 2022

    def __post_init__(self) -> None:
        num_weights = sum(
            (inputs + 1) * units for inputs, units in zip(self.layers, self.layers[1:])
        )
        if not 0 < num_weights <= MAX_WEIGHTS:
            raise ValueError(
                f"A perceptron has at least one and at most {MAX_WEIGHTS:,} weights, not {num_weights:,}."
            )
        if min(self.max_epochs, self.epochs_per_leg) < 1:
            raise ValueError("Training takes at least one epoch, and so does a leg.")


class Checkpoint(NamedTuple):
    """The state needed to resume training after the given number of ``epochs``."""

    epochs: int
    recent_losses: list[float]
    has_converged: bool
    model: EstimatorModel | None

    def epochs_to_go(self, perceptron: Perceptron) -> int:
        """Return the number of epochs until the next checkpoint, or 0 if training is complete."""
        return (
            0
            if self.has_converged
            else min(perceptron.epochs_per_leg, perceptron.max_epochs - self.epochs)
        )

    def followed_by(
        self,
        history: list[float],
        rows: int,
        perceptron: Perceptron,
        model: EstimatorModel | None,
    ) -> Checkpoint:
        """Return the next checkpoint, given the loss at the start of the interval and after each step."""
        max_iter = self.epochs_to_go(perceptron)
        # Count at least one epoch: even an interval with no optimiser steps makes one pass over the data.
        losses = self.recent_losses[:-1] + history
        epochs = self.epochs + min(max(len(history) - 1, 1), max_iter)
        improvement = (
            losses[-1 - PROGRESS_EPOCHS] - losses[-1]
            if len(losses) > PROGRESS_EPOCHS
            else math.inf
        )
        has_stalled = len(
            history
        ) <= max_iter or improvement < perceptron.tolerance + 2 / math.sqrt(rows)
        return Checkpoint(
            epochs,
            losses[-1 - PROGRESS_EPOCHS :],
            has_stalled and epochs >= perceptron.min_epochs,
            model,
        )


def _fit_scaler(vectors: DataFrame, width: int, divisor: float | None) -> Transformer:
    if divisor:
        return ElementwiseProduct(
            scalingVec=Vectors.dense([1 / divisor] * width),
            inputCol=UNSCALED,
            outputCol=SCALED,
        )
    return StandardScaler(withMean=True, inputCol=UNSCALED, outputCol=SCALED).fit(
        vectors
    )


def _as_scaler(scaling: Transformer) -> Scaler:
    if isinstance(scaling, ElementwiseProduct):
        return Scaler.dividing_by(1 / scaling.getScalingVec()[0])
    return Scaler(scaling.mean.toArray(), scaling.std.toArray())


@contextmanager
def prepared_examples(
    train: DataFrame, rows: int, width: int, divisor: float | None
) -> Iterator[tuple[DataFrame, Transformer]]:
    """Repartition, cache and scale the training data, and yield it with the scaling transformer."""
    with cached(laid_out(train, rows * width / VALUES_PER_TASK, UNSCALED)) as vectors:
        scaling = _fit_scaler(vectors, width, divisor)
        yield scaling.transform(vectors), scaling


def legs_after(
    checkpoint: Checkpoint | None,
    vectors: DataFrame,
    scaling: Transformer,
    rows: int,
    perceptron: Perceptron,
) -> Iterator[Checkpoint]:
    """Train on prepared examples, resuming from ``checkpoint`` if given, and yield each new checkpoint."""
    estimator = MultilayerPerceptronClassifier(
        featuresCol=SCALED, layers=list(perceptron.layers), seed=perceptron.seed
    )
    checkpoint = checkpoint or Checkpoint(0, [], False, None)
    while max_iter := checkpoint.epochs_to_go(perceptron):
        if checkpoint.model:
            estimator.setInitialWeights(checkpoint.model.model.weights)
        model = estimator.setMaxIter(max_iter).fit(vectors)
        history = model.summary().objectiveHistory
        model.clear(model.initialWeights)
        checkpoint = checkpoint.followed_by(
            history, rows, perceptron, EstimatorModel(model, scaling)
        )
        yield checkpoint


def _train(
    vectors: DataFrame, scaling: Transformer, rows: int, perceptron: Perceptron
) -> Checkpoints:
    return {
        checkpoint.epochs: checkpoint.model
        for checkpoint in legs_after(None, vectors, scaling, rows, perceptron)
    }


def _fit_by_max_epochs(
    vectors: DataFrame, scaling: Transformer, rows: int, alike: Sequence[Perceptron]
) -> dict[Perceptron, Checkpoints]:
    """Fit perceptrons that differ only in ``max_epochs``, reusing an early-stopped fit for all higher limits."""
    fits, stopped_early = {}, None
    for perceptron in sorted(alike, key=lambda config: config.max_epochs):
        fits[perceptron] = checkpoints = stopped_early or _train(
            vectors, scaling, rows, perceptron
        )
        stopped_early = (
            checkpoints if max(checkpoints) < perceptron.max_epochs else None
        )
    return fits


def _build_mllib_model(
    spark: SparkSession, perceptron: Perceptron, weights: np.ndarray | None = None
) -> Model:
    """Build an MLlib model with the given weights, or MLlib's initial weights, by fitting for zero iterations."""
    dummy_df = create_small_df(
        spark, [([0.0] * perceptron.layers[0], 0)], "features array<double>, label int"
    )
    layers = list(perceptron.layers)
    seed = perceptron.seed
    estimator = MultilayerPerceptronClassifier(
        featuresCol=SCALED, layers=layers, seed=seed, maxIter=0
    )
    if weights is not None:
        estimator.setInitialWeights(Vectors.dense(weights))
    model = estimator.fit(as_vectors(dummy_df, SCALED))
    model.clear(model.initialWeights)
    return model


def _optimiser(weights: np.ndarray, rows: int, perceptron: Perceptron) -> Generator:
    """Run L-BFGS as a generator that returns the weights at each checkpoint, keyed by completed epochs."""
    checkpoint = Checkpoint(0, [], False, None)
    weights_by_epoch = {}
    loss_and_gradient = None
    while max_iter := checkpoint.epochs_to_go(perceptron):
        weights, history, gradient = yield from minimise(
            weights, max_iter, loss_and_gradient
        )
        checkpoint = checkpoint.followed_by(history, rows, perceptron, None)
        loss_and_gradient = (history[-1], gradient)
        weights_by_epoch[checkpoint.epochs] = weights
    return weights_by_epoch


def _fit_compatible_perceptrons(
    df: DataFrame,
    fold_counts: dict[int, int],
    perceptrons: Sequence[Perceptron],
    folds: Sequence[int | None],
) -> dict[tuple[Perceptron, int | None], Checkpoints]:
    """Fit perceptrons with the same inputs and classes per held-out fold. Fold fits keep only the last checkpoint."""
    spark = df.sparkSession
    row_count = sum(fold_counts.values())
    width = perceptrons[0].layers[0]
    divisor = perceptrons[0].input_divisor
    train_dfs = [
        df if fold is None else df.filter(F.col("fold") != fold) for fold in folds
    ]
    scalings = run_concurrently(
        spark,
        [
            partial(_fit_scaler, as_vectors(train_df, UNSCALED), width, divisor)
            for train_df in train_dfs
        ],
    )
    scalers = (
        [Scaler.dividing_by(divisor)] * len(folds)
        if divisor
        else [*map(_as_scaler, scalings)]
    )
    initial_weights = {
        config: _build_mllib_model(spark, config).weights.toArray()
        for config in perceptrons
    }
    fits = {
        (config, fold): (
            Objective(config.layers, scaler, fold),
            _optimiser(weights, row_count - fold_counts.get(fold, 0), config),
        )
        for fold, scaler in zip(folds, scalers)
        for config, weights in initial_weights.items()
    }

    def build_models(
        config: Perceptron, fold: int | None, weights_by_epoch: dict[int, np.ndarray]
    ) -> Checkpoints:
        epochs_to_keep = weights_by_epoch if fold is None else [max(weights_by_epoch)]
        scaling = scalings[folds.index(fold)]
        return {
            epochs: EstimatorModel(
                _build_mllib_model(spark, config, weights_by_epoch[epochs]), scaling
            )
            for epochs in epochs_to_keep
        }

    results = run_optimisers(df, row_count, list(fits.values()))
    build_jobs = [
        partial(build_models, *key, weights_by_epoch)
        for key, weights_by_epoch in zip(fits, results)
    ]
    return dict(
        zip(
            fits,
            run_concurrently(spark, build_jobs, spark.sparkContext.defaultParallelism),
        )
    )


def _fit_perceptron_groups(
    df: DataFrame,
    fold_counts: dict[int, int],
    perceptrons: Sequence[Perceptron],
    folds: Sequence[int | None],
) -> dict[tuple[Perceptron, int | None], Checkpoints]:
    configs_by_input: dict[tuple, list[Perceptron]] = {}
    for config in dict.fromkeys(perceptrons):
        configs_by_input.setdefault(
            (config.layers[0], config.layers[-1], config.input_divisor), []
        ).append(config)
    group_fits = [
        _fit_compatible_perceptrons(df, fold_counts, group, folds)
        for group in configs_by_input.values()
    ]
    return {
        key: checkpoints for fits in group_fits for key, checkpoints in fits.items()
    }


def fit_large_folds(
    df: DataFrame, perceptrons: Sequence[Perceptron], folds: int
) -> dict[int, list[EstimatorModel]]:
    """Fit the perceptrons for each held-out fold in shared passes. Return ``{}`` if MLlib should fit them instead."""
    df = df.filter(F.col("fold").isNotNull())
    fold_counts = dict(df.groupBy("fold").count().collect()) if perceptrons else {}
    row_count = sum(fold_counts.values())
    trainable_folds = [
        fold for fold in range(folds) if fold_counts.get(fold, 0) < row_count
    ]
    if row_count <= MLLIB_ROWS or not trainable_folds:
        return {}
    fits = _fit_perceptron_groups(df, fold_counts, perceptrons, trainable_folds)
    return {
        fold: [final_model(fits[config, fold]) for config in perceptrons]
        for fold in trainable_folds
    }


def score_perceptrons(models: Sequence[EstimatorModel], df: DataFrame) -> list[Score]:
    """Score perceptrons like ``score_models``, but in batches for large datasets, as MLlib predicts row by row."""
    networks = {
        f"probabilities_{index}": (
            model.model.getLayers(),
            model.model.weights.toArray(),
            _as_scaler(model.scaling),
        )
        for index, model in enumerate(models)
    }

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, STEP_ROWS)
            for batch in batches
            for start in range(0, len(batch), STEP_ROWS)
        ):
            features = as_matrix(chunk["features"])
            columns = {"label": chunk["label"]}
            for name, (layers, weights, scaler) in networks.items():
                values = probabilities(layers, weights, scaler.apply(features)).ravel()
                columns[name] = pa.ListArray.from_arrays(
                    np.arange(0, len(values) + 1, layers[-1], np.int32), values
                )
            yield pa.record_batch(columns)

    schema = ", ".join(["label int", *[f"{name} array<double>" for name in networks]])
    scored_df = df.select("features", F.col("label").cast("int")).mapInArrow(
        predict, schema
    )
    scored_df = scored_df.withColumns(
        {f"{name}_class": argmax(name) for name in networks}
    )
    metrics = [
        F.struct(
            F.count("*"), log_loss("label", name), accuracy("label", f"{name}_class")
        )
        for name in networks
    ]
    return [Score(*metric_row) for metric_row in scored_df.agg(*metrics).first()]


def fit_perceptrons(
    train: DataFrame, perceptrons: Sequence[Perceptron], parallelism: int = 1
) -> list[Checkpoints]:
    """Fit each perceptron from scratch on all rows, ``parallelism`` at a time, sharing one cached copy of the data.

    The models depend only on the data and settings. Storage and the cluster affect only floating-point rounding.
    """
    spark, row_count, fits = train.sparkSession, train.count() if perceptrons else 0, {}
    if row_count > MLLIB_ROWS:
        fits = _fit_perceptron_groups(
            train.withColumn("fold", F.lit(NO_FOLD)),
            {NO_FOLD: row_count},
            perceptrons,
            [None],
        )
        return [fits[perceptron, None] for perceptron in perceptrons]
    groups_by_input: dict[tuple, dict[Perceptron, list[Perceptron]]] = {}
    for config in dict.fromkeys(perceptrons):
        groups = groups_by_input.setdefault(
            (config.layers[0], config.layers[-1], config.input_divisor), {}
        )
        groups.setdefault(replace(config, max_epochs=1), []).append(config)
    for (width, num_classes, divisor), groups in groups_by_input.items():
        if not row_count:
            log.warning(
                "There are no examples to learn from, so all classes are taken to be equally likely."
            )
            dummy_rows = [(label, [0.0] * width, label) for label in range(num_classes)]
            train = create_small_df(
                spark, dummy_rows, "id bigint, features array<double>, label int"
            )
        with prepared_examples(train, row_count, width, divisor) as prepared:
            jobs = [
                partial(_fit_by_max_epochs, *prepared, row_count or num_classes, group)
                for group in groups.values()
            ]
            for group_fits in run_concurrently(spark, jobs, parallelism):
                fits.update(group_fits)
    return [fits[perceptron] for perceptron in perceptrons]


def final_model(legs: Checkpoints) -> EstimatorModel:
    """Return the model from the last checkpoint."""
    return legs[max(legs)]


def fit_with_curve(
    train: DataFrame, validation: DataFrame, perceptron: Perceptron
) -> Trained:
    """Fit on ``train`` and evaluate every checkpoint on both sets. The validation set does not affect training."""
    (checkpoints,) = fit_perceptrons(train, [perceptron])
    scoring_jobs = [
        partial(score_models, list(checkpoints.values()), df)
        for df in (train, validation)
    ]
    history = [
        Measurement(*point)
        for point in zip(
            checkpoints, *run_concurrently(train.sparkSession, scoring_jobs)
        )
    ]
    return Trained(final_model(checkpoints), max(checkpoints), history)
