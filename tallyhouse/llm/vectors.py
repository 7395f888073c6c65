"""Validation, distance metrics and deduplication for embedding vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import list_values

# Recall audit probes are collected and broadcast, so their total size (rows x dimensions) is capped.
MAX_PROBE_CELLS = 8_000_000


class RecallError(RuntimeError):
    """Raised when an audit finds that the recall of an approximate result is too low."""


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    return list_values(vectors).astype(np.float64).reshape(len(vectors), -1)


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors, avoiding overflow and underflow at any magnitude."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _euclidean(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Centre on the minimum-norm point to keep the squared terms small and avoid catastrophic cancellation.
    origin = np.take_along_axis(
        left, np.vecdot(left, left).argmin(axis=-1)[..., None, None], axis=-2
    )
    left, right = left - origin, right - origin
    sq_distances = (
        np.vecdot(left, left)[..., :, None]
        + np.vecdot(right, right)[..., None, :]
        - 2 * (left @ right.mT)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


@dataclass(frozen=True)
class Metric:
    """A distance metric: ``prepare`` preprocesses each vector once, and ``between`` computes pairwise distances."""

    prepare: Callable[[np.ndarray], np.ndarray]
    between: Callable[[np.ndarray, np.ndarray], np.ndarray]


EUCLIDEAN = Metric(np.asarray, _euclidean)
COSINE = Metric(unit_length, lambda left, right: np.maximum(1 - left @ right.mT, 0))


def filter_valid_vectors(
    rows: DataFrame, id_column: str, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the id and ``vector`` of each valid row, along with the number of dimensions.

    A row is dropped if its id is null, or if its ``embedding`` is null, is all zeros, contains a null or
    non-finite value, or does not have ``dimensions`` elements. ``dimensions`` defaults to the most common size.
    """

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    valid = (
        rows.select(F.col(id_column).cast("long"), vector.alias("vector"))
        .dropna()
        .filter(
            F.forall("vector", is_finite) & F.exists("vector", lambda value: value != 0)
        )
    )
    if dimensions is None:
        most_common = (
            valid.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        dimensions = most_common["size"] if most_common else 1
    return valid.filter(F.size("vector") == dimensions), dimensions


def deduplicate_by_id(vectors: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, keeping the lexicographically smallest vector."""
    return vectors.groupBy(id_column).agg(F.min("vector").alias("vector"))


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return each distinct ``vector`` with its smallest ``vec_id`` as ``node`` and its row count as ``copies``."""
    return vectors.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )


def draw_probes(
    rows: DataFrame, id_column: str, count: int, dimensions: int
) -> pa.Table:
    """Deterministically sample up to ``count`` rows, within the broadcast limit, to compare against all vectors."""
    return (
        rows.orderBy(F.xxhash64(id_column))
        .limit(min(count, MAX_PROBE_CELLS // dimensions))
        .toArrow()
    )
