"""Sufficient statistics (sums of squares and cross products) for fitting scalers and linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.operators.partials import as_matrix, reduce_partitions
from tallyhouse.runtime import get_target_parallelism

# A scatter matrix of this width takes 128 MB.
MAX_WIDTH = 4_096


class Moments(NamedTuple):
    """Row count, column means and scatter matrix (sums of products of deviations from the means).

    Storing centred rather than raw products avoids catastrophic cancellation when a column's mean is much
    larger than its standard deviation, and gives constant columns a scatter of exactly zero.
    """

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        return cls(0, np.zeros(width), np.zeros((width, width)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        shifted = matrix.astype(np.float64) - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, shifted.T @ shifted)

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation of each column, or 0 with fewer than two rows."""
        return np.sqrt(np.diag(self.scatter) / max(self.rows - 1, 1))

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix X'X of the uncentred values."""
        return self.scatter + self.rows * np.outer(self.mean, self.mean)


def pool_two(left: tuple, right: tuple) -> Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    left, right = Moments(*left), Moments(*right)
    if not left.rows or not right.rows:
        return left if left.rows else right
    row_count = left.rows + right.rows
    delta = right.mean - left.mean
    correction = np.outer(delta, delta) * (left.rows * right.rows / row_count)
    return Moments(
        row_count,
        left.mean + delta * (right.rows / row_count),
        left.scatter + right.scatter + correction,
    )


def merge_moments(partials: Iterable[Moments], width: int) -> Moments:
    """Merge partial moments into the moments of the combined rows."""
    return reduce(pool_two, partials, Moments.empty(width))


def moments_by_part(
    df: DataFrame,
    to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    width: int,
    num_groups: int,
) -> dict[int, Moments]:
    """Compute moments for each of a small number of groups, such as folds, in a single pass.

    The last column of ``df`` is the group id. ``to_matrix`` converts a batch's other columns to ``width`` columns.
    """
    if width > MAX_WIDTH:
        raise ValueError(
            f"{width} columns are too many for a scatter matrix; the limit is {MAX_WIDTH}."
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tuple[int, Moments]]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            matrix = to_matrix(batch)
            group_ids = batch.columns[-1].to_numpy()
            for group_id in np.unique(group_ids).tolist():
                batch_moments = Moments.of(matrix[group_ids == group_id])
                totals[group_id] = (
                    pool_two(totals[group_id], batch_moments)
                    if group_id in totals
                    else batch_moments
                )
        return totals.items()

    num_tasks = get_target_parallelism(df.sparkSession)
    merged = reduce_partitions(
        df.coalesce(num_tasks),
        aggregate_partition,
        pool_two,
        num_tasks,
        8 * num_groups * width * width,
    )
    group_moments = {
        group_id: Moments(*partial) for group_id, partial in sorted(merged.items())
    }
    if not all(
        np.isfinite(moments.scatter).all() for moments in group_moments.values()
    ):
        raise ValueError(
            "The rows hold null, NaN or infinite values; drop those first."
        )
    return group_moments


def integer_gram(df: DataFrame, vector: ColumnLike, width: int) -> DataFrame:
    """Compute the exact upper triangle of X'X for wide vectors of 16-bit integers, including zero entries.

    Each task multiplies its rows as doubles, in chunks small enough to avoid rounding, and Spark sums the
    partial results. Shuffle size depends on the width, not on the row count.
    """
    max_chunk_rows = 2**53 // 2**30

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, max_chunk_rows):
                chunk = as_matrix(batch[0].slice(start, max_chunk_rows)).astype(
                    np.float64
                )
                gram += (chunk.T @ chunk).astype(np.int64)
        sums = pa.array([gram[i, i:] for i in range(width)])
        yield pa.record_batch(
            {"term_i": np.arange(width, dtype=np.int32), "sums": sums}
        )

    vectors_df = df.select(as_column(vector).cast("array<smallint>"))
    # Add a row of zeros so that every entry is emitted even when the input is empty.
    zeros_df = df.sparkSession.range(1, numPartitions=1).select(
        F.expr(f"array_repeat(0S, {width})")
    )
    padded_df = vectors_df.union(zeros_df).coalesce(
        get_target_parallelism(df.sparkSession)
    )
    return (
        padded_df.mapInArrow(compute_partial_gram, "term_i int, sums array<bigint>")
        .select("term_i", F.posexplode("sums").alias("offset", "partial_sum"))
        .groupBy("term_i", (F.col("term_i") + F.col("offset")).alias("term_j"))
        .agg(F.sum("partial_sum").alias("product_sum"))
    )
