"""Least squares, ridge and Bayesian linear regression.

A single pass aggregates the feature and label moments per split or fold. Scaling, fitting and test errors
are all computed from those small matrices, so comparing models or folds needs no additional passes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import binarize
from tallyhouse.models.features import Encoder, Scaler, fit_encoder
from tallyhouse.models.moments import Moments, moments_by_part, merge_moments
from tallyhouse.operators.sampling import TEST, TRAIN
from tallyhouse.runtime import create_small_df

# Without a penalty, eigenvalues of X'X below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Regressor:
    """Settings for solving ``(X'X + penalty * I) w = X'y``. The bias is a column of ones and is also penalised."""

    penalty: float
    bias: bool


def ols(bias: bool = True) -> Regressor:
    """Return an ordinary least squares regressor, which uses the minimum-norm solution if X is rank deficient."""
    return Regressor(0.0, bias)


def ridge(strength: float, bias: bool = True) -> Regressor:
    """Return a ridge regressor that minimises ``|Xw - y|^2 + strength / 2 * |w|^2``."""
    return Regressor(strength / 2, bias)


def bayesian(alpha: float, bias: bool = True) -> Regressor:
    """Return a regressor for the posterior mean under a zero-mean prior of precision ``alpha`` and unit noise."""
    return Regressor(alpha, bias)


STANDARD_REGRESSORS = {
    "ols": ols(bias=False),
    "ridge": ridge(1.0, bias=False),
    "ridge_bias": ridge(1.0),
    "bayes": bayesian(1.0),
}


class Standardise(Enum):
    """Which columns to z-score before fitting, using training set statistics."""

    NOTHING = "nothing"
    FEATURES = "features"
    FEATURES_AND_LABEL = "features and label"


@dataclass(frozen=True)
class Design:
    """The feature encoder and label column of a regression."""

    encoder: Encoder
    label: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        label: str,
    ) -> Design:
        return cls(fit_encoder(df, numeric, categorical), label)

    @property
    def width(self) -> int:
        return len(self.encoder.names) + 1

    def moments(self, df: DataFrame) -> Moments:
        """Compute the moments of the features and label, with the label as the last column."""
        return self.moments_by(df, F.lit(0), [0])[0]

    def moments_by(
        self, df: DataFrame, group_col: Column, group_ids: Sequence[int]
    ) -> list[Moments]:
        """Compute the moments for each of ``group_ids``. Groups without rows get empty moments."""
        encoder = self.encoder

        def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return np.column_stack(
                [
                    encoder.matrix(batch),
                    batch.columns[-2].to_numpy(zero_copy_only=False),
                ]
            )

        encoded_df = df.select(
            *encoder.codes(), F.col(self.label).cast("double"), group_col
        )
        encoded_df = encoded_df.toDF(
            *[f"c{position}" for position in range(len(encoded_df.columns))]
        )
        group_moments = moments_by_part(
            encoded_df, to_matrix, self.width, len(group_ids)
        )
        return [
            group_moments.get(group_id, Moments.empty(self.width))
            for group_id in group_ids
        ]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. The weights and bias are in the scaled units defined by ``scaler``."""

    design: Design
    scaler: Scaler
    weights: np.ndarray
    bias: float | None

    @classmethod
    def solve(
        cls,
        design: Design,
        train: Moments,
        regressor: Regressor,
        standardise: Standardise,
    ) -> LinearModel:
        """Fit a model from the training set moments."""
        scale_mask = np.full(design.width, standardise is not Standardise.NOTHING)
        scale_mask[-1] = standardise is Standardise.FEATURES_AND_LABEL
        scaler = Scaler(
            np.where(scale_mask, train.mean, 0.0),
            np.where(scale_mask, train.deviation, 1.0),
        )
        mean = (train.mean - scaler.mean) * scaler.factor
        scatter = train.scatter * np.outer(scaler.factor, scaler.factor)
        if regressor.bias:
            mean = np.insert(mean, 0, 1.0)
            scatter = np.pad(scatter, (1, 0))
        gram = Moments(train.rows, mean, scatter).gram
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
        # X'y has no component in the null space, so dropping that space only removes noise from a penalised fit.
        tolerance = (
            len(eigenvalues) * np.finfo(float).eps
            if regressor.penalty
            else RANK_TOLERANCE
        )
        nonzero_mask = eigenvalues > tolerance * eigenvalues.max(initial=0.0)
        basis = eigenvectors[:, nonzero_mask]
        weights = basis @ (
            basis.T @ gram[:-1, -1] / (eigenvalues[nonzero_mask] + regressor.penalty)
        )
        if regressor.bias:
            return cls(design, scaler, weights[1:], float(weights[0]))
        return cls(design, scaler, weights, None)

    @property
    def terms(self) -> list[tuple[str, float]]:
        """The (feature name, weight) pairs, preceded by the bias if there is one."""
        coefficients = list(zip(self.design.encoder.names, self.weights.tolist()))
        return (
            coefficients if self.bias is None else [("bias", self.bias), *coefficients]
        )

    def prediction(self) -> Column:
        """Return the prediction in the label's original units, or null if any numeric feature is null."""
        slopes = self.weights * self.scaler.factor[:-1]
        intercept = (self.bias or 0.0) - float(slopes @ self.scaler.mean[:-1])
        return self.scaler.restore(self.design.encoder.dot(slopes) + intercept, -1)

    def rmse(self, test: Moments) -> float | None:
        """Compute the root mean squared error from the test set moments, in the units used for fitting."""
        if not test.rows:
            return None
        error_coefs = np.append(self.weights, -1.0) * self.scaler.factor
        mean_error = error_coefs @ (test.mean - self.scaler.mean) + (self.bias or 0.0)
        return math.sqrt(
            mean_error**2
            + max(error_coefs @ test.scatter @ error_coefs, 0.0) / test.rows
        )


def fit_linear(
    train_df: DataFrame,
    design: Design,
    regressor: Regressor,
    standardise: Standardise = Standardise.FEATURES_AND_LABEL,
) -> LinearModel:
    """Fit a single linear model on all rows of ``train_df``."""
    return LinearModel.solve(design, design.moments(train_df), regressor, standardise)


@dataclass(frozen=True)
class RegressorComparison:
    """Comparison results. ``scores`` has one row per model; ``predictions`` adds a column per model to the test set."""

    models: Mapping[str, LinearModel]
    scores: DataFrame
    test: DataFrame

    @property
    def predictions(self) -> DataFrame:
        return self.test.withColumns(
            {name: model.prediction() for name, model in self.models.items()}
        )


def compare_regressors(
    df: DataFrame,
    design: Design,
    regressors: Mapping[str, Regressor] = STANDARD_REGRESSORS,
) -> RegressorComparison:
    """Fit each regressor on the standardised training set and score it on the test set, as given by ``split``."""
    train, test = design.moments_by(df, (F.col("split") == TEST).cast("int"), (0, 1))
    models = {
        name: LinearModel.solve(
            design, train, regressor, Standardise.FEATURES_AND_LABEL
        )
        for name, regressor in regressors.items()
    }
    scores_df = create_small_df(
        df.sparkSession,
        [
            (name, train.rows, test.rows, model.rmse(test))
            for name, model in models.items()
        ],
        "model string, train_rows bigint, test_rows bigint, rmse double",
    )
    return RegressorComparison(models, scores_df, df.filter(F.col("split") == TEST))


def cross_validate_alpha(
    df: DataFrame, design: Design, alphas: Sequence[float], folds: int
) -> DataFrame:
    """Cross-validate the Bayesian model's RMSE for each alpha using the ``fold`` column, rescaling per fold.

    Rows in fold -1 are always used for training. The result is empty if any held-out fold is empty.
    """
    train_only, *held_out = design.moments_by(df, F.col("fold"), range(-1, folds))
    training = [
        merge_moments(
            [train_only, *held_out[:fold], *held_out[fold + 1 :]], design.width
        )
        for fold in range(folds)
    ]
    results = []
    for alpha in alphas if all(test.rows for test in held_out) else ():
        fold_rmse = [
            LinearModel.solve(
                design, train, bayesian(alpha), Standardise.FEATURES_AND_LABEL
            ).rmse(test)
            for train, test in zip(training, held_out)
        ]
        results.append((float(alpha), fold_rmse, sum(fold_rmse) / folds))
    return create_small_df(
        df.sparkSession,
        results,
        "alpha double, fold_rmse array<double>, mean_rmse double",
    )


def classify_by_regression(
    df: DataFrame,
    design: Design,
    regressor: Regressor = ols(bias=False),
    threshold: float = 0.75,
) -> DataFrame:
    """Regress a 0/1 label on standardised features and return the test rows with ``score`` and ``prediction``."""
    model = fit_linear(
        df.filter(F.col("split") == TRAIN), design, regressor, Standardise.FEATURES
    )
    scored_df = df.filter(F.col("split") == TEST).withColumn(
        "score", model.prediction()
    )
    return scored_df.withColumn("prediction", binarize("score", threshold))
