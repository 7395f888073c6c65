"""Cross-validation and grid search over examples with a zero-based ``fold`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.classifiers import Learner, fit_classifier
from tallyhouse.models.descent import Recipe, Run
from tallyhouse.models.estimators import EstimatorModel, score_models
from tallyhouse.models.perceptron import (
    Perceptron,
    final_model,
    fit_large_folds,
    fit_perceptrons,
    score_perceptrons,
)
from tallyhouse.models.training import Classifier, Score, train_networks
from tallyhouse.operators.rows import append
from tallyhouse.runtime import run_concurrently, create_small_df

Grid = Mapping[str, Sequence[Any]]

FOLD_SCORES_SCHEMA = (
    "model string, fold int, held_out_rows bigint, loss double, accuracy double"
)

# Means are rounded to this many decimal places so that floating-point noise does not break a tie.
TIE_DECIMALS = 12

# Number of MLlib candidates fitted concurrently on each fold.
PARALLELISM = 2


def _score_fold(
    folded: DataFrame,
    fold: int,
    learners: Mapping[str, Learner],
    parallelism: int,
    fitted: list[EstimatorModel] | None,
) -> dict[str, Score]:
    """Score each learner on one held-out fold.

    Perceptrons share one data layout of the fold unless already ``fitted``. Other models are released after scoring.
    """
    train_df = folded.filter(F.col("fold") != fold)
    held_out_df = folded.filter(F.col("fold") == fold)
    perceptrons = {
        name: learner
        for name, learner in learners.items()
        if isinstance(learner, Perceptron)
    }
    other_names = [name for name in learners if name not in perceptrons]

    def fit_and_score(name: str) -> Score:
        return score_models(
            [fit_classifier(train_df, learners[name].copy())], held_out_df
        )[0]

    if fitted:
        scores = score_perceptrons(fitted, held_out_df)
    else:
        fits = fit_perceptrons(train_df, list(perceptrons.values()), parallelism)
        scores = score_models([*map(final_model, fits)], held_out_df)
    scores += run_concurrently(
        folded.sparkSession,
        [partial(fit_and_score, name) for name in other_names],
        parallelism,
    )
    return dict(zip([*perceptrons, *other_names], scores))


def cross_validate(
    folded: DataFrame,
    learners: Mapping[str, Learner],
    folds: int,
    parallelism: int = PARALLELISM,
) -> DataFrame:
    """Return each named learner's loss and accuracy on each fold, after fitting it from scratch on the other folds.

    Every fit is distributed, and all folds run concurrently. Recipes share Spark jobs, as do perceptrons on large
    datasets; the other learners run ``parallelism`` at a time on each fold.
    """
    spark = folded.sparkSession
    mllib_learners = {
        name: learner
        for name, learner in learners.items()
        if not isinstance(learner, Recipe)
    }
    fitted = fit_large_folds(
        folded,
        [learner for learner in learners.values() if isinstance(learner, Perceptron)],
        folds,
    )
    scoring_tasks = [
        partial(
            _score_fold, folded, fold, mllib_learners, parallelism, fitted.get(fold)
        )
        for fold in range(folds)
    ]
    scores_by_fold = run_concurrently(spark, scoring_tasks)
    scores = [
        (name, fold, *score)
        for fold, fold_scores in enumerate(scores_by_fold)
        for name, score in fold_scores.items()
    ]
    runs = {
        (name, fold): Run(recipe, fold)
        for name, recipe in learners.items()
        if name not in mllib_learners
        for fold in range(folds)
    }
    if runs:
        network_fits = train_networks(folded, list(runs.values()))
        scores += [
            (*key, *fit.history[-1].held_out) for key, fit in zip(runs, network_fits)
        ]
    return create_small_df(spark, scores, FOLD_SCORES_SCHEMA)


def fold_summary(
    scores_df: DataFrame, metric: str = "accuracy", by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return each group's metric values in fold order, with their unweighted mean and population standard deviation."""
    fold_values = F.sort_array(F.collect_list(F.struct("fold", metric)))[metric]
    return scores_df.groupBy(*by).agg(
        fold_values.alias(f"fold_{metric}"),
        F.round(F.avg(metric), TIE_DECIMALS).alias(f"mean_{metric}"),
        F.round(F.stddev_pop(metric), TIE_DECIMALS).alias(f"std_{metric}"),
    )


def expand_grid(grid: Grid) -> list[dict[str, Any]]:
    """Return the Cartesian product of the grid's values, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def best_candidates(
    results_df: DataFrame, metric: str = "mean_accuracy", k: int = 1
) -> DataFrame:
    """Return the ``k`` candidates with the highest metric, breaking ties by lowest candidate ID."""
    return results_df.orderBy(F.desc(metric), "candidate").limit(k)


@dataclass(frozen=True)
class SearchResult:
    """One row of parameters and accuracies per candidate, the best parameters, and the refitted best model."""

    results: DataFrame
    best: dict[str, Any]
    model: Classifier


def _search_grid(
    folded: DataFrame,
    build: Callable[..., Learner],
    candidates: Sequence[dict[str, Any]],
    folds: int,
    parallelism: int,
) -> tuple[DataFrame, dict[str, Any]]:
    learners = {str(index): build(**params) for index, params in enumerate(candidates)}
    scores_df = cross_validate(folded, learners, folds, parallelism)
    summary_df = fold_summary(
        scores_df.withColumn("candidate", F.col("model").cast("int")), by=["candidate"]
    )
    params_table = pa.Table.from_pylist(
        [{"candidate": index, **params} for index, params in enumerate(candidates)]
    )
    params_table = params_table.cast(
        pa.schema(
            [
                f.with_type(pa.int32()) if f.type == pa.int64() else f
                for f in params_table.schema
            ]
        )
    )
    best_index = best_candidates(summary_df).first()["candidate"]
    results_df = folded.sparkSession.createDataFrame(params_table).join(
        summary_df, "candidate"
    )
    return (
        results_df.withColumn("is_best", F.col("candidate") == best_index),
        candidates[best_index],
    )


def staged_search(
    folded: DataFrame,
    build: Callable[..., Learner],
    grids: Sequence[Grid],
    folds: int,
    start: Mapping[str, Any] | None = None,
    parallelism: int = PARALLELISM,
) -> SearchResult:
    """Search the grids sequentially on the same folds, carrying the best parameters forward to each stage.

    ``build`` creates a learner from parameters. ``start`` provides a value for every parameter that the first grid
    does not vary. The final best candidate is refitted on the full dataset.
    """
    best_params, stage_dfs = dict(start or {}), []
    for stage, grid in enumerate(grids, start=1):
        results_df, best_params = _search_grid(
            folded,
            build,
            [{**best_params, **params} for params in expand_grid(grid)],
            folds,
            parallelism,
        )
        stage_dfs.append(results_df.select(F.lit(stage).alias("stage"), "*"))
    return SearchResult(
        append(stage_dfs), best_params, fit_classifier(folded, build(**best_params))
    )


def grid_search(
    folded: DataFrame,
    build: Callable[..., Learner],
    grid: Grid,
    folds: int,
    parallelism: int = PARALLELISM,
) -> SearchResult:
    """Cross-validate every parameter combination in one grid and refit the best candidate."""
    return staged_search(folded, build, [grid], folds, parallelism=parallelism)
