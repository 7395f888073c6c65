"""Random hyperplane LSH. Nearby vectors often share a cell (bucket), so cells seed graphs and give entry points."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.vectors import Metric, draw_probes, to_matrix, unit_length

# Target number of nodes per cell, which determines the number of hyperplanes per table.
CELL_SIZE = 16

# Sample size for estimating the median that the hyperplanes pass through. All vectors are then assigned to cells.
CENTRE_SAMPLE = 1024


def cell_bits(num_nodes: int) -> int:
    """Return the number of hyperplanes per hash table."""
    return math.ceil(math.log2(max(num_nodes / CELL_SIZE, 1)))


def tables_needed(num_nodes: int, cosine: float, miss_prob: float) -> int:
    """Return the table count that misses a pair at ``cosine`` with at most ``miss_prob``, given evenly spread nodes."""
    collision_prob = (1 - math.acos(cosine) / math.pi) ** cell_bits(num_nodes)
    return (
        math.ceil(math.log(miss_prob) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def centred_tables_needed(
    points: DataFrame, num_nodes: int, dimensions: int, cosine: float, miss_prob: float
) -> int:
    """Estimate ``tables_needed`` for hyperplanes through the median of the unit vectors, using the mean miss rate.

    At distance r from the centre, a pair's centred cosine similarity is 1 - (1 - cosine) / r^2. Near the centre,
    a point's neighbour may lie in any direction, which in high dimensions is effectively orthogonal. A point with
    enough neighbours to fill a cell even within the sample is assumed to collide with some in every table.
    """
    sample = draw_probes(
        points.select("node", "vector"), "node", CENTRE_SAMPLE, dimensions
    )
    if not len(sample):
        return 1
    unit_vectors = unit_length(to_matrix(sample["vector"]))
    squared_distances = np.square(unit_vectors - np.median(unit_vectors, axis=0)).sum(
        axis=1
    )
    centred_cosines = np.maximum(
        1 - (1 - cosine) / np.maximum(squared_distances, 1e-30), 0
    )
    centred_cosines[
        np.count_nonzero(unit_vectors @ unit_vectors.T >= cosine, axis=1) > CELL_SIZE
    ] = 1
    table_miss_probs = 1 - (1 - np.arccos(centred_cosines) / np.pi) ** cell_bits(
        num_nodes
    )
    table_counts = range(tables_needed(num_nodes, centred_cosines.min(), miss_prob))
    return bisect_left(
        table_counts,
        True,
        key=lambda tables: np.mean(table_miss_probs**tables) <= miss_prob,
    )


@dataclass(frozen=True)
class Hyperplanes:
    """LSH ``tables``, each with ``bits`` hyperplanes through ``centre``. Normals are generated from the seed."""

    metric: Metric
    centre: np.ndarray
    tables: int
    bits: int
    seed: int

    @classmethod
    def through(
        cls,
        points: DataFrame,
        num_nodes: int,
        dimensions: int,
        metric: Metric,
        tables: int,
        seed: int = 0,
    ) -> Hyperplanes:
        """Create hyperplanes through the sample median of ``points``, which has ``node`` and ``vector`` columns.

        Learned embeddings tend to lie in a narrow cone, which hyperplanes through the origin would mostly miss.
        """
        sample = draw_probes(
            points.select("node", "vector"), "node", CENTRE_SAMPLE, dimensions
        )
        centre = (
            np.median(metric.prepare(to_matrix(sample["vector"])), axis=0)
            if len(sample)
            else np.zeros(dimensions)
        )
        return cls(metric, centre, tables, cell_bits(num_nodes), seed)

    def cells(self, vector: ColumnLike) -> Column:
        """Return the vector's cell id in each hash table."""

        @F.arrow_udf("array<bigint>")
        def hash_to_cells(vectors: pa.Array) -> pa.Array:
            rng = np.random.default_rng(self.seed)
            centred = self.metric.prepare(to_matrix(vectors)) - self.centre
            cell_ids = np.empty((len(vectors), self.tables), np.int64)
            for table in range(self.tables):
                sign_bits = (
                    centred @ rng.standard_normal((len(self.centre), self.bits)) > 0
                )
                cell_ids[:, table] = sign_bits @ (1 << np.arange(self.bits))
            return to_list_array(cell_ids.ravel(), np.full(len(vectors), self.tables))

        return hash_to_cells(vector)
