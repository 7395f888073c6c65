"""Exact-size train/test splits and cross-validation folds, independent of input row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import Order, number_rows, part_number, shuffled

TRAIN, TEST = "train", "test"
NO_FOLD = -1


def in_first_fraction(
    df: DataFrame,
    order: Order,
    fraction: float,
    rounding: Callable[[Fraction], int] = math.ceil,
) -> Column:
    """Return a predicate that is true for the first ``rounding(fraction * n)`` of the n rows."""
    exact_fraction = Fraction(str(fraction))
    if not 0 <= exact_fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not {fraction}.")
    return part_number(df, order, lambda n: [rounding(exact_fraction * n)]) == 0


def ordered_split(
    df: DataFrame,
    order: Order,
    train_fraction: float = 0.8,
    rounding: Callable[[Fraction], int] = math.ceil,
) -> DataFrame:
    """Add a ``split`` column: ``train`` for the first rows in the given order and ``test`` for the rest."""
    return df.withColumn(
        "split",
        F.when(in_first_fraction(df, order, train_fraction, rounding), TRAIN).otherwise(
            TEST
        ),
    )


def random_split(
    df: DataFrame, id_column: str, seed: int, test_fraction: float = 0.2
) -> DataFrame:
    """Add a ``split`` column, holding out exactly ``ceil(test_fraction * n)`` rows sampled by id hash."""
    train_fraction = 1 - Fraction(str(test_fraction))
    return ordered_split(df, shuffled(id_column, seed=seed), train_fraction, math.floor)


def sample_at_most(
    df: DataFrame, max_rows: int | None, id_column: str, seed: int
) -> DataFrame:
    """Sample exactly ``max_rows`` rows by id hash, or return all rows if there are fewer or it is ``None``."""
    if max_rows is None:
        return df
    return df.filter(
        part_number(df, shuffled(id_column, seed=seed), lambda _: [max_rows]) == 0
    )


def block_folds(df: DataFrame, order: Order, folds: int) -> DataFrame:
    """Add a ``fold`` column with ``n // folds`` contiguous rows per fold. Leftover rows get -1 and are train-only."""
    part_index = part_number(
        df, order, lambda n: [(fold + 1) * (n // folds) for fold in range(folds)]
    )
    return df.withColumn("fold", F.pmod(part_index + 1, F.lit(folds + 1)) + NO_FOLD)


def balanced_folds(
    df: DataFrame, id_column: str, folds: int, seed: int, stratify: str | None = None
) -> DataFrame:
    """Add a ``fold`` column by assigning shuffled rows round-robin, per class if ``stratify`` names a column.

    Fold sizes differ by at most one, within each class when stratified; the first folds get the extra rows.
    """
    numbered_df = number_rows(
        df, shuffled(id_column, seed=seed), [stratify] if stratify else [], name="fold"
    )
    return numbered_df.withColumn("fold", (F.col("fold") % folds).cast("int"))


def expand_folds(folds_df: DataFrame, folds: int) -> DataFrame:
    """Replicate each row once per fold, marked ``test`` in its assigned fold and ``train`` in all others."""
    return (
        folds_df.withColumnRenamed("fold", "_own_fold")
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
        .withColumn(
            "split", F.when(F.col("fold") == F.col("_own_fold"), TEST).otherwise(TRAIN)
        )
        .drop("_own_fold")
    )
