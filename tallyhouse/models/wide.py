"""Linear models on high-cardinality one-hot features, such as one level per employee.

Categorical levels are stored in a lookup table, and each row is encoded as a sparse vector with one entry per column.
X'X is never formed: conjugate gradient (Hestenes and Stiefel, 1952) needs only its product with a vector, which takes
one pass over the rows. Cross-validation solves all folds and penalties in the same passes. Small solver vectors are
broadcast. Larger ones are stored as a table of blocks and shuffled to the row blocks that need them, so only a few
sums per pass are collected to the driver. Both strategies produce the same weights.

Features are not standardised, since z-scores would give the rarest levels the weakest penalty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.features import numeric_vector
from tallyhouse.models.linear import Regressor
from tallyhouse.models.metrics import rmse
from tallyhouse.operators.blocks import (
    BLOCK_SCHEMA,
    Block,
    Parts,
    collect_blocks,
    map_blocks,
    serialise_blocks,
    map_blocks_by_key,
    materialise_blocks,
    deserialise_blocks,
)
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.operators.partials import add_up, as_matrix, reduce_partitions
from tallyhouse.operators.rows import append
from tallyhouse.operators.sampling import NO_FOLD
from tallyhouse.runtime import (
    cached,
    materialise,
    release_materialised,
    scratch_tables,
    create_small_df,
    get_target_parallelism,
)
from tallyhouse.sinks.folders import overwrite_writer

# Column name used for the intercept term.
BIAS = "(bias)"

# Maximum number of weights (32 MB) to broadcast in one pass.
MAX_BROADCAST_FEATURES = 4_000_000

# The broadcast solver collects its vectors after each of hundreds of passes. Above this many weights across all
# systems, the blocked solver is used instead.
MAX_COLLECTED_WEIGHTS = 250_000

# Approximate limits on weights per feature block (across all systems) and rows per row block.
BLOCK_WEIGHTS, BLOCK_ROWS = 1_000_000, 250_000

# The most frequent features co-occur the most. Inverting X'X for this many roughly halves the number of passes.
DENSE_FEATURES = 1024

MAX_PASSES = 2_000

WEIGHTS_SCHEMA = "value string, row_count bigint, weight double, column_name string"

# Without a penalty there is no error bound, so the solver stops at this fraction of the initial residual norm.
_RELATIVE_RESIDUAL = 1e-12

_SOLUTION_COLUMNS = ["system", "feature", "weight"]


def _looked_up(
    df: DataFrame, lookup_df: DataFrame, columns: Sequence[str], result_column: str
) -> DataFrame:
    """Add a ``_found`` array with each column's ``result_column``, looked up by ``column_name`` and ``value``."""
    rows = df.withColumn(
        "_found",
        F.array().cast(
            f"array<{lookup_df.schema[result_column].dataType.simpleString()}>"
        ),
    )
    for name in columns:
        levels = (
            lookup_df.filter(F.col("column_name") == name)
            .select("value", result_column)
            .toDF("_value", "_own")
        )
        rows = skew_safe_lookup(
            rows.withColumn("_value", F.col(name).cast("string")), levels, ["_value"]
        )
        rows = rows.withColumn("_found", F.array_append("_found", F.col("_own"))).drop(
            "_value", "_own"
        )
    return rows


@dataclass(frozen=True)
class WideEncoder:
    """Sparse encoder for ``size`` features: optional ``bias``, numeric columns, then levels by descending frequency.

    ``terms`` maps each ``feature`` index to its ``column_name`` and, for levels, its ``value`` and ``row_count``.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    bias: bool
    terms: DataFrame
    size: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        bias: bool = True,
    ) -> WideEncoder:
        """Assign a feature index to every non-null categorical value. Levels are never dropped or merged."""
        fixed_names = [*[BIAS] * bias, *numeric]
        value_map = F.create_map(
            *[
                part
                for name in categorical
                for part in (F.lit(name), F.col(name).cast("string"))
            ]
        )
        pairs = df.select(
            F.explode(value_map.cast("map<string, string>")).alias(
                "column_name", "value"
            )
        ).dropna()
        levels = materialise(
            pairs.groupBy(*pairs.columns).agg(F.count("*").alias("row_count")), "levels"
        )
        level_terms = number_rows(
            levels,
            ascending(-F.col("row_count"), *pairs.columns),
            start=len(fixed_names),
            name="feature",
        )
        fixed_terms = create_small_df(
            df.sparkSession,
            enumerate(fixed_names),
            "feature bigint, column_name string",
        )
        # Partition by column name so Spark has accurate per-column sizes when choosing a join strategy.
        terms = materialise(
            level_terms.unionByName(fixed_terms, allowMissingColumns=True),
            "terms",
            ["column_name"],
        )
        size = len(fixed_names) + levels.count()
        release_materialised(levels)
        return cls(tuple(numeric), tuple(categorical), bias, terms, size)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector as ``indices`` and ``values``. Null and unseen levels are encoded as 0 at index 0."""
        fixed_values = F.concat(
            F.array_repeat(F.lit(1.0), int(self.bias)), numeric_vector(self.numeric)
        )
        level_indices = F.transform("_found", lambda index: F.coalesce(index, F.lit(0)))
        vector = {
            "indices": F.concat(
                F.transform(fixed_values, lambda _, index: index.cast("long")),
                level_indices,
            ),
            "values": F.concat(
                fixed_values,
                F.transform("_found", lambda index: index.isNotNull().cast("double")),
            ),
        }
        return (
            _looked_up(df, self.terms, self.categorical, "feature")
            .withColumns(vector)
            .drop("_found")
        )


def _require_finite(total: float) -> None:
    if not math.isfinite(total):
        raise ValueError(
            "The rows hold null, NaN or infinite values; drop those first."
        )


def _residual_threshold(
    initial_residual: float, penalty: float, tolerance: float
) -> float:
    """Return the residual norm at which to stop. The weight error is at most the residual divided by the penalty."""
    _require_finite(initial_residual)
    return tolerance * penalty or _RELATIVE_RESIDUAL * initial_residual


def _iter_passes() -> Iterator[int]:
    yield from range(MAX_PASSES)
    raise ArithmeticError(
        f"The weights have not settled in {MAX_PASSES} passes; raise the penalty or the tolerance."
    )


def _sum_batches(
    rows: DataFrame, shapes: Sequence, add_batch: Callable[..., None]
) -> tuple:
    """Accumulate each partition's batches into arrays of the given shapes and sum across partitions, in one pass."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> list[tuple[int, tuple]]:
        sums = tuple(map(np.zeros, shapes))
        for batch in batches:
            add_batch(
                as_matrix(batch["indices"]), as_matrix(batch["values"]), batch, *sums
            )
        return [(0, sums)]

    zeros = tuple(map(np.zeros, shapes))
    num_tasks = get_target_parallelism(rows.sparkSession)
    size_bytes = sum(array.nbytes for array in zeros)
    return reduce_partitions(
        rows, aggregate_partition, add_up, num_tasks, size_bytes, repeated=True
    ).get(0, zeros)


class _LinearSystem(NamedTuple):
    """Normal equations with an L2 ``penalty``, excluding the held-out ``fold`` if one is given."""

    fold: int | None
    penalty: float


def _exclude_fold(rows: DataFrame, fold: int | None) -> DataFrame:
    return rows if fold is None else rows.filter(F.col("fold") != fold)


class _Moments(NamedTuple):
    """X'y, the diagonal of X'X, and the eigendecomposition of its submatrix for the most frequent features."""

    targets: np.ndarray
    squares: np.ndarray
    spectrum: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, size: int) -> _Moments:
        num_dense = min(size, DENSE_FEATURES)

        def add_moments(
            indices: np.ndarray,
            values: np.ndarray,
            batch: pa.RecordBatch,
            *sums: np.ndarray,
        ) -> None:
            np.add.at(
                sums[0],
                indices,
                values * batch["label"].to_numpy(zero_copy_only=False)[:, None],
            )
            np.add.at(sums[1], indices, values * values)
            dense_indices = np.minimum(indices, num_dense)
            for index, value in zip(dense_indices.T, values.T):
                np.add.at(
                    sums[2], (index[:, None], dense_indices), value[:, None] * values
                )

        targets, squares, gram = _sum_batches(
            rows, [size, size, (num_dense + 1, num_dense + 1)], add_moments
        )
        _require_finite(targets.sum() + squares.sum())
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:num_dense, :num_dense])
        return cls(targets, squares, np.maximum(eigenvalues, 0), eigenvectors)

    def preconditioned(self, vector: np.ndarray, penalty: float) -> np.ndarray:
        # Only unpreconditioned conjugate gradient avoids the null space and converges to the minimum-norm solution.
        if not penalty:
            return vector
        num_dense = len(self.spectrum)
        dense_part = self.basis @ (
            vector[:num_dense] @ self.basis / (self.spectrum + penalty)
        )
        return np.append(dense_part, (vector / (self.squares + penalty))[num_dense:])


class _ConjugateGradientState:
    """Solver state for one linear system. The caller applies X'X so that multiple systems can share a pass."""

    def __init__(self, moments: _Moments, penalty: float, tolerance: float):
        self.moments = moments
        self.penalty = penalty
        self.residual = moments.targets
        self.goal = _residual_threshold(
            float(np.linalg.norm(self.residual)), penalty, tolerance
        )
        self.weights, self.direction, self.energy = (
            np.zeros_like(self.residual),
            np.zeros_like(self.residual),
            math.inf,
        )

    @property
    def is_settled(self) -> bool:
        return np.linalg.norm(self.residual) <= self.goal

    def next_direction(self) -> np.ndarray:
        preconditioned = self.moments.preconditioned(self.residual, self.penalty)
        energy = self.residual @ preconditioned
        self.direction, self.energy = (
            preconditioned + energy / self.energy * self.direction,
            energy,
        )
        return self.direction

    def move(self, product: np.ndarray) -> None:
        """Update the weights and residual, given the product of X'X and the search direction."""
        product = product + self.penalty * self.direction
        step = self.energy / (self.direction @ product)
        self.weights, self.residual = (
            self.weights + step * self.direction,
            self.residual - step * product,
        )


def _products(
    rows: DataFrame, folds: Sequence[int | None], vectors: np.ndarray
) -> np.ndarray:
    """Multiply X'X by every vector in a single pass, excluding each vector's held-out fold."""
    broadcast_vectors = rows.sparkSession.sparkContext.broadcast(vectors)

    def add_products(
        indices: np.ndarray,
        values: np.ndarray,
        batch: pa.RecordBatch,
        products: np.ndarray,
    ) -> None:
        for fold, vector, product in zip(folds, broadcast_vectors.value, products):
            row_dots = np.vecdot(values, vector[indices])
            if fold is not None:
                row_dots[batch["fold"].to_numpy() == fold] = 0
            np.add.at(product, indices.ravel(), (values * row_dots[:, None]).ravel())

    (products,) = _sum_batches(rows, [vectors.shape], add_products)
    broadcast_vectors.destroy()
    return products


def _solve_by_broadcast(
    rows: DataFrame, size: int, systems: Sequence[_LinearSystem], tolerance: float
) -> np.ndarray:
    """Return one row of weights per system. Converged systems are skipped in later passes."""
    moments = {
        fold: _Moments.of(_exclude_fold(rows, fold), size)
        for fold in {system.fold for system in systems}
    }
    solvers = [
        (fold, _ConjugateGradientState(moments[fold], penalty, tolerance))
        for fold, penalty in systems
    ]
    for _ in _iter_passes():
        unconverged = [
            (fold, solver) for fold, solver in solvers if not solver.is_settled
        ]
        if not unconverged:
            break
        folds, active_solvers = zip(*unconverged)
        directions = np.array([solver.next_direction() for solver in active_solvers])
        for solver, product in zip(active_solvers, _products(rows, folds, directions)):
            solver.move(product)
    return np.array([solver.weights for _, solver in solvers])


class _StripePartitioner(NamedTuple):
    """Assigns features round-robin to ``count`` blocks in stripes of ``width``. The most frequent start block 0."""

    count: int
    width: int
    size: int

    def features(self, block: int) -> np.ndarray:
        starts = np.arange(block * self.width, self.size, self.count * self.width)
        indices = np.add.outer(starts, np.arange(self.width)).ravel()
        return indices[indices < self.size]

    def locate(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's block id and its position within that block."""
        stripe, offset = np.divmod(features, self.width)
        return stripe % self.count, stripe // self.count * self.width + offset


class _RowBlock(NamedTuple):
    """Sparse rows with local ``indices`` over the features they use. ``spans`` has each feature block's index range."""

    indices: np.ndarray
    values: np.ndarray
    folds: np.ndarray
    spans: dict[int, slice]

    def scatter(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.indices.ravel(), entry_values.ravel())


class _FeatureBlock(NamedTuple):
    """State for a block of features: the positions each row block uses, and the diagonal of X'X per fold.

    ``vectors`` holds each system's weights, residual, search direction and the penalised X'X times that direction.
    """

    routes: dict[int, np.ndarray]
    squares: dict[int | None, np.ndarray]
    vectors: dict[int, Sequence[np.ndarray]]


# Reserved ``part`` ids for the blocked solver's state. Messages between blocks use the sender's block id instead.
_ROWS, _FEATURES, _SUMS = range(-3, 0)


class _BlockedSolver:
    """Distributed conjugate gradient solver for multiple systems. Vectors are never collected to the driver.

    Each pass is one Spark action. Feature blocks update their state and send search directions to the row blocks,
    which return partial products. The collected sums give the step size and also precompute the residual's squared
    preconditioned norm (``energy``) after that step (Meurant, 1987).
    """

    def __init__(self, rows: DataFrame, size: int, systems: Sequence[_LinearSystem]):
        spark = rows.sparkSession
        width = min(size, DENSE_FEATURES)
        self.systems = systems
        self.folds = list({system.fold for system in systems})
        num_cores = spark.sparkContext.defaultParallelism
        num_weights = size * len(systems)
        min_blocks = min(num_cores, math.ceil(2 * num_weights / BLOCK_WEIGHTS))
        num_blocks = min(
            max(min_blocks, math.ceil(num_weights / BLOCK_WEIGHTS)),
            math.ceil(size / width),
        )
        self.stripes = _StripePartitioner(num_blocks, width, size)
        self.row_blocks = max(min_blocks, math.ceil(rows.count() / BLOCK_ROWS))
        self.tasks = min(max(num_blocks, self.row_blocks), num_cores)
        dense_columns = {
            "indices": F.expr(f"transform(indices, i -> if(i < {width}, i, 0))"),
            "values": F.expr(
                f"zip_with(indices, values, (i, x) -> if(i < {width}, x, 0))"
            ),
        }
        eigenpairs = {
            fold: _Moments.of(
                _exclude_fold(rows.withColumns(dense_columns), fold), width
            )[2:]
            for fold in self.folds
        }
        self.corners = spark.sparkContext.broadcast(eigenpairs)

    def lay_out(self, rows: DataFrame) -> DataFrame:
        """Build the row blocks and feature blocks, with residuals initialised to X'y."""

        def build_row_block(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            indices, values = (
                as_matrix(group[name].combine_chunks()).T.copy()
                for name in ("indices", "values")
            )
            block_ids, positions = self.stripes.locate(indices)
            used_features, local_indices = np.unique(
                block_ids * self.stripes.size + positions, return_inverse=True
            )
            block_ids, positions = np.divmod(used_features, self.stripes.size)
            spans = {
                i: slice(*np.searchsorted(block_ids, [i, i + 1]))
                for i in np.unique(block_ids).tolist()
            }
            row_block = _RowBlock(
                local_indices.astype(np.int32), values, group["fold"].to_numpy(), spans
            )
            row_block_id = key[0].as_py()
            train_values = [values * (row_block.folds != fold) for fold in self.folds]
            labels = group["label"].to_numpy()
            moments = np.array(
                [
                    [row_block.scatter(x * labels), row_block.scatter(x * x)]
                    for x in train_values
                ]
            )
            messages = [
                (
                    i,
                    row_block_id,
                    (positions[span].astype(np.int32), moments[..., span]),
                )
                for i, span in spans.items()
            ]
            return pa.Table.from_batches(
                serialise_blocks([(row_block_id, _ROWS, row_block), *messages])
            )

        def build_feature_block(key: int, parts: Parts) -> Iterator[Block]:
            routes = {}
            moments = np.zeros((len(self.folds), 2, len(self.stripes.features(key))))
            for part, payload in parts:
                if part == _ROWS:
                    yield key, part, payload
                else:
                    routes[part] = payload[0]
                    moments[..., payload[0]] += payload[1]
            if routes:
                targets, squares = (
                    dict(zip(self.folds, moments[:, i])) for i in range(2)
                )
                initial_vectors = [
                    np.outer([0, 1, 0, 0], targets[fold]) for fold, _ in self.systems
                ]
                yield key, _FEATURES, _FeatureBlock(
                    routes, squares, dict(enumerate(initial_vectors))
                )

        # Co-locate rows by their rarest feature so its weight is sent to one block. If even that feature is
        # frequent, partition by row id to avoid skew.
        partition_key = F.expr(
            f"if(array_max(indices) < {self.stripes.width}, row, array_max(indices))"
        )
        keyed_df = rows.withColumn(
            "number", F.pmod(F.xxhash64(partition_key), F.lit(self.row_blocks))
        )
        return map_blocks_by_key(
            keyed_df.groupBy("number").applyInArrow(build_row_block, BLOCK_SCHEMA),
            build_feature_block,
            self.tasks,
        )

    def _steered(
        self, block: int, squares: dict, system: int, vector: np.ndarray
    ) -> np.ndarray:
        fold, penalty = self.systems[system]
        eigenpairs = (
            (np.zeros(0), np.zeros((0, 0))) if block else self.corners.value[fold]
        )
        return _Moments(vector, squares[fold], *eigenpairs).preconditioned(
            vector, penalty
        )

    def one_pass(
        self,
        layout: DataFrame,
        state: DataFrame,
        updates: dict[int, tuple[float, float]],
    ) -> DataFrame:
        """Advance each system in ``updates`` by its ``(step, beta)`` and apply X'X to the new search direction."""

        def apply_updates(key: int, block: _FeatureBlock) -> Iterator[list[np.ndarray]]:
            for system, (step, beta) in updates.items():
                weights, residual, direction, product = block.vectors[system]
                residual = residual - step * product
                preconditioned = self._steered(key, block.squares, system, residual)
                yield [
                    weights + step * direction,
                    residual,
                    preconditioned + beta * direction,
                    preconditioned,
                ]

        def send_directions(key: int, _: int, payload: tuple) -> Iterator[Block]:
            block = _FeatureBlock(*payload)
            directions = np.array(
                [direction for _, _, direction, _ in apply_updates(key, block)]
            )
            yield from (
                (row_block_id, key, directions.take(positions, axis=1))
                for row_block_id, positions in block.routes.items()
            )

        def compute_products(key: int, parts: Parts) -> Iterator[Block]:
            rows = _RowBlock(*next(parts)[1])
            rows, vectors = rows._replace(
                indices=rows.indices.astype(np.intp)
            ), np.hstack([payload for _, payload in parts])
            for system, vector in zip(updates, vectors):
                row_dots = np.einsum("ij,ij->j", rows.values, vector[rows.indices])
                vector[:] = rows.scatter(
                    rows.values * (row_dots * (rows.folds != self.systems[system].fold))
                )
            yield from (
                (block, key, vectors[:, span]) for block, span in rows.spans.items()
            )

        def reduce_products(key: int, parts: Parts) -> Iterator[Block]:
            block = _FeatureBlock(*next(parts)[1])
            products = np.zeros((len(updates), len(self.stripes.features(key))))
            for row_block_id, partial_products in parts:
                for product, partial_product in zip(products, partial_products):
                    np.add.at(product, block.routes[row_block_id], partial_product)
            vectors, sums = {}, []
            for system, product, (weights, residual, direction, preconditioned) in zip(
                updates, products, apply_updates(key, block)
            ):
                product += self.systems[system].penalty * direction
                quadratic_term = product @ self._steered(
                    key, block.squares, system, product
                )
                sums.append(
                    [
                        residual @ residual,
                        residual @ preconditioned,
                        direction @ product,
                        product @ preconditioned,
                        quadratic_term,
                    ]
                )
                vectors[system] = weights, residual, direction, product
            yield key, _FEATURES, block._replace(vectors=vectors)
            yield key, _SUMS, np.array(sums)

        feature_blocks = state.filter(F.col("part") == _FEATURES)
        product_inputs = map_blocks(feature_blocks, send_directions).union(
            layout.filter(F.col("part") == _ROWS)
        )
        return map_blocks_by_key(
            map_blocks_by_key(product_inputs, compute_products, self.tasks).union(
                feature_blocks
            ),
            reduce_products,
            self.tasks,
        )

    def weights(self, state: DataFrame, systems: Sequence[int]) -> DataFrame:
        def extract_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, _, payload in deserialise_blocks(batches):
                block = _FeatureBlock(*payload)
                features = self.stripes.features(key)
                for system in systems:
                    yield pa.record_batch(
                        [
                            np.full_like(features, system),
                            features,
                            block.vectors[system][0],
                        ],
                        _SOLUTION_COLUMNS,
                    )

        feature_blocks = state.filter(F.col("part") == _FEATURES)
        return feature_blocks.mapInArrow(
            extract_weights, "system bigint, feature bigint, weight double"
        )


def _solve_in_blocks(
    rows: DataFrame, size: int, systems: Sequence[_LinearSystem], tolerance: float
) -> Iterator[DataFrame]:
    """Yield the weights of the systems as they converge. Converged systems are skipped in later passes."""
    solver = _BlockedSolver(rows, size, systems)
    state = layout = materialise_blocks(solver.lay_out(rows), "solver")
    updates, thresholds = dict.fromkeys(range(len(systems)), (0.0, 0.0)), {}
    for _ in _iter_passes():
        previous_state, state = state, materialise_blocks(
            solver.one_pass(layout, state, updates), "solver"
        )
        if previous_state is not layout:
            release_materialised(previous_state)
        block_sums = [
            sums for _, _, sums in collect_blocks(state.filter(F.col("part") == _SUMS))
        ]
        totals, updates = (
            dict(zip(updates, sum(block_sums, np.zeros((len(updates), 5))))),
            {},
        )
        for system, (
            squared_norm,
            energy,
            curvature,
            cross_term,
            quadratic_term,
        ) in totals.items():
            threshold = _residual_threshold(
                math.sqrt(squared_norm), systems[system].penalty, tolerance
            )
            if math.sqrt(squared_norm) > thresholds.setdefault(system, threshold):
                step = energy / curvature
                updates[system] = step, max(
                    1 + step * (step * quadratic_term - 2 * cross_term) / energy, 0
                )
        if converged := [system for system in totals if system not in updates]:
            yield materialise(solver.weights(state, converged), "weights")
        if not updates:
            break
    solver.corners.unpersist()


def _encode_sparse_rows(
    df: DataFrame, encoder: WideEncoder, label: str, fold: Column
) -> DataFrame:
    label_and_fold = F.col(label).cast("double").alias("_label"), F.coalesce(
        fold.cast("int"), F.lit(NO_FOLD)
    ).alias("_fold")
    encoded = encoder.transform(
        df.select(
            *dict.fromkeys([*encoder.numeric, *encoder.categorical]), *label_and_fold
        )
    )
    columns = (
        "monotonically_increasing_id() AS row",
        "indices",
        "values",
        "_label AS label",
        "_fold AS fold",
    )
    return materialise(encoded.selectExpr(*columns), "sparse-rows")


def _solve(
    rows: DataFrame, size: int, systems: Sequence[_LinearSystem], tolerance: float
) -> Iterator[DataFrame]:
    """Yield DataFrames that together hold the ``weight`` of each ``feature`` for each zero-indexed ``system``."""
    spark = rows.sparkSession
    if size > MAX_BROADCAST_FEATURES or size * len(systems) > MAX_COLLECTED_WEIGHTS:
        yield from _solve_in_blocks(rows, size, systems, tolerance)
        return
    batch_size = MAX_BROADCAST_FEATURES // max(size, 1)
    with cached(rows.drop("row").coalesce(get_target_parallelism(spark))) as cached_df:
        for start in range(0, len(systems), batch_size):
            weights = _solve_by_broadcast(
                cached_df, size, systems[start : start + batch_size], tolerance
            )
            system, feature = (indices.ravel() for indices in np.indices(weights.shape))
            yield spark.createDataFrame(
                pa.table([start + system, feature, weights.ravel()], _SOLUTION_COLUMNS)
            )


@dataclass(frozen=True)
class WideModel:
    """Linear model with a ``weight`` per ``column_name`` and ``value``. Bias and numeric terms have a null value."""

    weights: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``estimate``, which is null if any numeric feature is null, and the row's count of ``known_levels``."""
        column_weights = self.weights.groupBy("column_name").agg(
            F.expr("max(weight) FILTER (WHERE value IS NULL)")
        )
        slopes = dict(sorted(column_weights.collect()))
        base_estimate: Column = F.lit(slopes.pop(BIAS, 0.0))
        base_estimate = sum(
            (
                F.col(name) * slope
                for name, slope in slopes.items()
                if slope is not None
            ),
            base_estimate,
        )
        rows = _looked_up(
            df,
            self.weights,
            [name for name, slope in slopes.items() if slope is None],
            "weight",
        )
        level_weights = F.array_compact("_found")
        estimate = F.aggregate(
            level_weights, base_estimate, lambda total, weight: total + weight
        )
        return rows.withColumns(
            {"known_levels": F.size(level_weights), "estimate": estimate}
        ).drop("_found")

    def save(self, path: str) -> WideModel:
        """Overwrite the weights table at ``path`` and return a model backed by the saved table."""
        overwrite_writer(self.weights, path).format("parquet").partitionBy(
            "column_name"
        ).save()
        return WideModel.load(self.weights.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WideModel:
        """Load a model from the weights saved at ``path``."""
        return cls(spark.read.schema(WEIGHTS_SCHEMA).parquet(path))


def fit_wide(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    regressor: Regressor,
    tolerance: float = 1e-6,
) -> WideModel:
    """Solve ``(X'X + penalty * I) w = X'y`` on all training rows, one-hot encoding every observed level.

    With a penalty, the weights are within ``tolerance`` of the exact solution. Without one they are the minimum-norm
    least-squares solution, which takes many more passes. If the input is empty, every weight is 0.
    """
    with scratch_tables(train.sparkSession) as retain:
        encoder = WideEncoder.fit(train, numeric, categorical, regressor.bias)
        rows = _encode_sparse_rows(train, encoder, label, F.lit(NO_FOLD))
        (solution,) = _solve(
            rows, encoder.size, [_LinearSystem(None, regressor.penalty)], tolerance
        )
        weights = (
            encoder.terms.join(solution, "feature", "left")
            .fillna({"weight": 0.0})
            .drop("feature", "system")
        )
        return WideModel(retain(materialise(weights, "weights", ["column_name"])))


def cross_validate_wide(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    alphas: Sequence[float],
    folds: int,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Cross-validate the Bayesian model on the ``fold`` column, returning RMSE and ``is_best`` per prior strength.

    Rows are encoded once. This causes no data leakage: a level found only in a held-out fold gets a weight of 0 for
    that fold, like an unseen level. Rows whose fold is null or -1 are always used for training. Ties go to the first
    alpha. The result is empty if any fold is empty.
    """
    if folds < 2 or min(alphas, default=0) <= 0:
        raise ValueError(
            "Cross-validation needs at least two folds, and prior strengths above 0."
        )
    spark = df.sparkSession
    systems = [_LinearSystem(fold, alpha) for fold in range(folds) for alpha in alphas]
    with scratch_tables(spark):
        encoder = WideEncoder.fit(df, numeric, categorical)
        rows = _encode_sparse_rows(df, encoder, label, F.col("fold"))
        weights = append(
            [
                materialise(part, "weights")
                for part in _solve(rows, encoder.size, systems, tolerance)
            ]
        )
        weights = weights.withColumn("fold", F.expr(f"int(system div {len(alphas)})"))
        entries = rows.selectExpr(
            "row",
            "fold",
            "label",
            "inline(arrays_zip(indices, values)) AS (feature, x)",
        )
        estimates = skew_safe_lookup(
            entries, weights.hint("merge"), ["fold", "feature"], "inner"
        )
        estimates = estimates.groupBy("system", "row", "label").agg(
            F.expr("sum(x * weight) AS estimate")
        )
        rmse_by_system = dict(
            estimates.groupBy("system").agg(rmse("label", "estimate")).collect()
        )
    results = []
    if len(rmse_by_system) == len(systems):
        rmse_by_alpha = np.reshape(
            [rmse_by_system[i] for i in range(len(systems))], (folds, -1)
        ).T
        mean_rmse = rmse_by_alpha.mean(axis=1)
        is_best = np.arange(len(alphas)) == mean_rmse.argmin()
        results = zip(
            map(float, alphas),
            rmse_by_alpha.tolist(),
            mean_rmse.tolist(),
            is_best.tolist(),
        )
    return create_small_df(
        spark,
        results,
        "alpha double, fold_rmse array<double>, mean_rmse double, is_best boolean",
    )
