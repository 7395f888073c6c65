"""Checkpointed perceptron training that can resume after an application restart.

Spark recovers from a lost executor, but not from an application that terminates hours into training. Each checkpoint
is therefore persisted immediately: first the model, then a journal entry that references it. A later run resumes from
the latest entry, so an interruption loses at most one checkpoint interval. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.estimators import EstimatorModel, score_models
from tallyhouse.models.perceptron import (
    Checkpoint,
    Perceptron,
    legs_after,
    prepared_examples,
)
from tallyhouse.models.storage import load_model, save_model
from tallyhouse.runtime import create_small_df
from tallyhouse.sinks.folders import contains

JOURNAL_SCHEMA = (
    "epochs int, recent_losses array<double>, has_converged boolean, model string"
)
SCORES_SCHEMA = "epochs int, train_loss double, has_converged boolean, scored_rows bigint, loss double, accuracy double"

# Number of saved models to load and score in each pass over the data.
MODELS_PER_PASS = 8


@dataclass(frozen=True)
class CheckpointedFit:
    """The checkpoints of one training run stored under ``path``, up to and including ``max_epochs``."""

    spark: SparkSession
    path: str
    max_epochs: int

    def journal(self) -> list[Row]:
        """Return one row per completed checkpoint, ordered by epoch."""
        if not contains(self.spark, f"{self.path}/journal", "part-*"):
            return []
        journal_df = self.spark.read.schema(JOURNAL_SCHEMA).parquet(
            f"{self.path}/journal"
        )
        return sorted(journal_df.filter(F.col("epochs") <= self.max_epochs).collect())

    def model(self, entry: Row | None = None) -> EstimatorModel:
        """Load the model for a journal entry, defaulting to the latest."""
        return load_model(
            self.spark, f"{self.path}/{(entry or self.journal()[-1]).model}"
        )

    def record(self, checkpoint: Checkpoint) -> None:
        """Save a checkpoint under a unique name to avoid colliding with files from an interrupted attempt."""
        name = f"epoch-{checkpoint.epochs:05d}-{uuid.uuid4().hex[:8]}"
        save_model(self.spark, checkpoint.model, f"{self.path}/{name}")
        entry_df = create_small_df(
            self.spark, [checkpoint._replace(model=name)], JOURNAL_SCHEMA
        )
        entry_df.coalesce(1).write.parquet(f"{self.path}/journal", mode="append")

    def scores(self, df: DataFrame) -> DataFrame:
        """Return each checkpoint's ``train_loss``, plus the ``loss`` and ``accuracy`` of its saved model on ``df``."""
        entries, rows = self.journal(), []
        for start in range(0, len(entries), MODELS_PER_PASS):
            batch = entries[start : start + MODELS_PER_PASS]
            for entry, score in zip(batch, score_models([*map(self.model, batch)], df)):
                rows.append(
                    (entry.epochs, entry.recent_losses[-1], entry.has_converged, *score)
                )
        return create_small_df(self.spark, rows, SCORES_SCHEMA)


def fit_with_checkpoints(
    train: DataFrame, perceptron: Perceptron, checkpoint_dir: str
) -> CheckpointedFit:
    """Fit on all rows, resuming from the latest matching checkpoint in ``checkpoint_dir``.

    The checkpoints match those of an uninterrupted run. A fit is identified by its data checksum and settings, so
    changing either starts a new fit in a separate subdirectory. The exception is ``max_epochs``: raising it continues
    training unless the fit has converged. Rerunning a completed fit costs only the checksum pass.
    """
    spark = train.sparkSession
    row_count, checksum = train.agg(
        F.count("*"), F.sum(F.xxhash64("id", "features", "label").cast("decimal(38,0)"))
    ).first()
    if not row_count:
        raise ValueError("There are no examples to fit on.")
    fingerprint = hashlib.sha256(
        f"{row_count} {checksum} {replace(perceptron, max_epochs=1)}".encode()
    ).hexdigest()
    fit = CheckpointedFit(
        spark, f"{checkpoint_dir}/fit-{fingerprint[:16]}", perceptron.max_epochs
    )
    latest = next(
        (
            Checkpoint(*entry)._replace(model=fit.model(entry))
            for entry in fit.journal()[-1:]
        ),
        None,
    )
    if not latest or latest.epochs_to_go(perceptron):
        with prepared_examples(
            train, row_count, perceptron.layers[0], perceptron.input_divisor
        ) as prepared:
            for checkpoint in legs_after(latest, *prepared, row_count, perceptron):
                fit.record(checkpoint)
    return fit
