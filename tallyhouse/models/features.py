"""One-hot encoding and standardisation. Both are fitted once and then applied as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import one_hot
from tallyhouse.functions.columns import ColumnLike, array_literal, as_column, quoted
from tallyhouse.models.moments import Moments

MAX_LEVELS = 10_000


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def numeric_vector(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles, preserving nulls as null elements."""
    return F.expr(
        f"cast(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


@dataclass(frozen=True)
class Encoder:
    """Builds feature vectors from numeric columns followed by one-hot encoded categorical columns.

    No level is dropped. Null and unseen values are encoded as all zeros.
    """

    numeric: tuple[str, ...]
    levels: Mapping[str, tuple[str, ...]]

    @property
    def names(self) -> list[str]:
        """The feature names in order; indicators are named ``<column>_<value>``."""
        return [
            *self.numeric,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def _level_index(self, column: str) -> Column:
        position = F.array_position(
            array_literal(self.levels[column], "string"), F.col(column).cast("string")
        )
        return position.cast("int") - 1

    def vector(self) -> Column:
        """Return the features as an array of doubles."""
        indicators = [
            one_hot(self._level_index(name), len(levels), "double")
            for name, levels in self.levels.items()
        ]
        return F.concat(numeric_vector(self.numeric), *indicators)

    def codes(self) -> list[Column]:
        """Return compact features for a task: the numeric columns, then each categorical column's level index."""
        numeric_cols = [F.expr(f"double({quoted(name)})") for name in self.numeric]
        return [
            *numeric_cols,
            *(F.coalesce(self._level_index(name), F.lit(-1)) for name in self.levels),
        ]

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert a batch that starts with the ``codes`` columns to a matrix with one feature vector per row."""
        columns = (
            column.to_numpy(zero_copy_only=False)[:, None] for column in batch.columns
        )
        numeric_cols = [next(columns) for _ in self.numeric]
        indicators = [
            next(columns) == np.arange(len(levels)) for levels in self.levels.values()
        ]
        return np.hstack([*numeric_cols, *indicators], dtype=np.float64)

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature vector. The column's metadata lists the feature names under ``names``."""
        return df.select(
            "*", self.vector().alias(output_col, metadata={"names": self.names})
        )

    def dot(self, weights: np.ndarray) -> Column:
        """Return the dot product with ``weights``, looking up categorical weights to avoid building the vector."""
        products = [
            f"{quoted(name)} * {_double_literal(weight)}"
            for name, weight in zip(self.numeric, weights)
        ]
        total = F.expr(" + ".join(["0D", *products]))
        offset = len(self.numeric)
        for name, levels in self.levels.items():
            lookup = array_literal(
                weights[offset : offset + len(levels)].tolist(), "double"
            )
            total = total + F.coalesce(
                F.get(lookup, self._level_index(name)), F.lit(0.0)
            )
            offset = offset + len(levels)
        return total


def fit_encoder(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    max_levels: int = MAX_LEVELS,
) -> Encoder:
    """Collect the levels of all categorical columns in one pass, sorted by code point.

    Raise rather than truncate if there are over ``max_levels`` in total: such high cardinality indicates an ID column.
    """
    level_rows = []
    if categorical_cols:
        values = F.array(*[F.col(name).cast("string") for name in categorical_cols])
        levels_df = df.select(F.posexplode(values)).filter("col IS NOT NULL").distinct()
        level_rows = levels_df.orderBy("pos", "col").limit(max_levels + 1).collect()
    if len(level_rows) > max_levels:
        raise ValueError(
            f"The columns {', '.join(categorical_cols)} have more than {max_levels} levels in all."
        )
    levels = {
        name: tuple(level for pos, level in level_rows if pos == i)
        for i, name in enumerate(categorical_cols)
    }
    return Encoder(tuple(numeric_cols), levels)


@dataclass(frozen=True)
class Scaler:
    """Computes z-scores from fixed means and sample standard deviations. Zero-variance columns scale to 0."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Scaler:
        return cls(moments.mean, moments.deviation)

    @classmethod
    def dividing_by(cls, divisor: float) -> Scaler:
        """Create a scaler that divides by a constant without centring, e.g. by 255 for pixel values."""
        return cls(np.zeros(1), np.full(1, float(divisor)))

    @property
    def factor(self) -> np.ndarray:
        """The scale factor applied to each column after centring."""
        return np.divide(
            1.0,
            self.deviation,
            out=np.zeros_like(self.deviation),
            where=self.deviation > 0,
        )

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Standardise a batch of rows within a task."""
        return (matrix - self.mean) * self.factor

    def z_scores(self, columns: Sequence[str]) -> Column:
        """Return an array of z-scores. ``columns`` must match the columns the scaler was fitted on."""
        z_score_exprs = [
            (
                f"({quoted(name)} - {_double_literal(mean)}) / {_double_literal(stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(
                columns, self.mean, self.deviation, strict=True
            )
        ]
        return F.expr(f"array({', '.join(z_score_exprs)})")

    def restore(self, z_score: ColumnLike, index: int) -> Column:
        """Convert a z-score back to the original units of the column at ``index``."""
        return as_column(z_score) * float(self.deviation[index]) + float(
            self.mean[index]
        )


def fit_scaler(train: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on the training data. Reuse the same scaler for held-out data."""
    stat_exprs = [
        f"array({', '.join(f'coalesce({aggregate}(double({quoted(name)})), 0D)' for name in columns)})"
        for aggregate in ("avg", "stddev_samp")
    ]
    return Scaler(*map(np.array, train.selectExpr(*stat_exprs).first()))
