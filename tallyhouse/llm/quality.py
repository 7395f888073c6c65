"""Quality classifier using kernel ridge regression with random Fourier features and isotonic calibration.

Random cosine features approximate a Gaussian kernel over document statistics with a dot product. Each partition
computes a partial sum of the normal equations, so the system size is independent of the number of labelled rows.
Ridge scores are then mapped to probabilities by a non-decreasing function fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.operators.partials import as_matrix, reduce_partitions
from tallyhouse.runtime import materialise, scratch_tables

FOLDS = 3

# Calibration clips ridge scores to [-1, 2] and groups them into bins of width 1 / SCORE_STEPS.
SCORE_STEPS = 1000

# Lower bound on the standard deviation, so scaling does not over-amplify near-constant statistics.
MIN_DEVIATION = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for the kernel ``exp(-sum(((x - y) / length_scales)^2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Return one row of features per point."""
        return np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: the feature map, ridge weights, and calibration knots mapping scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: ColumnLike) -> Column:
        """Return the probability of label 1, given a text's ``text_statistics``.

        The model has no intercept, so out-of-distribution texts tend towards the score of label 0.
        """

        @F.arrow_udf("double")
        def quality(rows: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(as_matrix(rows)) @ self.weights,
                    self.knots,
                    self.probabilities,
                )
            )

        return quality(statistics)


def fit_isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / totals`` using the pool adjacent violators algorithm (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, totals, np.ones(len(totals))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.repeat(
        [num_positive / total for num_positive, total, _ in pools],
        [int(num_bins) for *_, num_bins in pools],
    )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""
    shape = (FOLDS, len(features.phases), len(features.phases) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        sums = None
        for batch in batches:
            sums = np.zeros(shape) if sums is None else sums
            rows = np.column_stack(
                [features(as_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums is not None:
            yield 0, (sums,)

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    size_bytes = 8 * math.prod(shape)
    total = reduce_partitions(
        examples.coalesce(num_partitions),
        aggregate_partition,
        lambda a, b: (a[0] + b[0],),
        num_partitions,
        size_bytes,
    )
    return total[0][0] if total else np.zeros(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit knots and probabilities on out-of-fold scores. Row ``i`` of ``weights`` was trained without fold ``i``."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", features(as_matrix(statistics)), weights[folds.to_numpy()]
            ).clip(-1, 2)
        )

    binned = examples.select(
        "label",
        F.round(score_out_of_fold("statistics", "fold") * SCORE_STEPS).alias("step"),
    )
    bin_counts = binned.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    if not bin_counts:
        return np.zeros(1), np.full(1, 0.5)
    bins, positives, totals = np.array(sorted(bin_counts), float).T
    return bins / SCORE_STEPS, fit_isotonic(positives, totals)


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 384,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows of ``doc_id``, ``statistics`` and ``label``; the id is only used to assign folds.

    ``bandwidth`` scales the kernel width; at 1, the width is the examples' typical distance from their mean.
    Rows whose label is not 0 or 1 are ignored. With no examples, every score is 0.5, and with a single
    class, every score equals that class's label.
    """
    with scratch_tables(examples.sparkSession):
        train_df = examples.filter(F.col("label").isin(0, 1)).withColumn(
            "fold", F.pmod(F.xxhash64("doc_id"), FOLDS)
        )
        train_df = materialise(
            train_df.select("statistics", "label", "fold"), "quality-examples"
        )
        stddev_exprs = [
            F.coalesce(F.stddev_pop(F.col("statistics")[i]), F.lit(0.0))
            for i in range(len(STATISTICS))
        ]
        stddevs = np.maximum(train_df.agg(*stddev_exprs).first(), MIN_DEVIATION)
        features = FourierFeatures.draw(
            stddevs * bandwidth * np.sqrt(len(STATISTICS)), n_features, seed
        )
        fold_equations = _normal_equations(train_df, features)
        total = fold_equations.sum(axis=0)
        cv_weights = np.array(
            [_solve_ridge(total - fold, penalty) for fold in fold_equations]
        )
        return QualityModel(
            features,
            _solve_ridge(total, penalty),
            *_fit_calibration(train_df, features, cv_weights),
        )


def score_quality(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", **options
) -> DataFrame:
    """Train on the labelled documents and return ``doc_id``, ``statistics`` and ``score`` for every row.

    Texts are read once and never shuffled. A null text is scored as an empty string. Duplicate rows are each
    scored, and a document counts once per distinct label in training. Labels with no matching document, and all
    other columns, are ignored. ``options`` are passed to ``fit_quality_model``. Empty input yields an empty
    result, and a text may be of any length that fits in one task.
    """
    doc_stats = materialise(
        documents.select("doc_id", text_statistics("text").alias("statistics")),
        "text-statistics",
    )
    distinct_labels = labels.select(
        "doc_id", F.col(label_col).alias("label")
    ).distinct()
    model = fit_quality_model(
        skew_safe_lookup(doc_stats, distinct_labels, ["doc_id"], "inner"), **options
    )
    return doc_stats.withColumn("score", model.score("statistics"))
