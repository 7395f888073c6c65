"""Default settings for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.runtime import new_checkpoint_path

AS_OF = datetime(2022, 7, 15, 22, 0)
REVIEW_PERIOD = "2022-Q2"

# Random seeds for the train/test split and for fold assignment.
SPLIT_SEED = 2021
FOLD_SEED = 1
FOLDS = 5


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``<output>/<name>``, or a new path in the shared checkpoint directory if ``output`` is not set."""
    return f"{output}/{name}" if output else new_checkpoint_path(spark, name)
