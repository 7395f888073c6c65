"""Jobs that train, tune and compare binary classifiers on the ``binary_samples`` table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import classifiers, tuning
from tallyhouse.models.architectures import dense_network
from tallyhouse.models.classifiers import Learner
from tallyhouse.models.descent import Recipe
from tallyhouse.models.history import read_history, write_history
from tallyhouse.models.perceptron import Perceptron
from tallyhouse.models.resumable import fit_with_checkpoints
from tallyhouse.models.storage import save_model
from tallyhouse.models.studies import compare_classifiers
from tallyhouse.operators.sampling import TEST, TRAIN, balanced_folds, random_split
from tallyhouse.plans.defaults import FOLD_SEED, FOLDS, SPLIT_SEED, output_folder
from tallyhouse.runtime import materialise
from tallyhouse.sources.tables import SAMPLE_FEATURES, read_table

# Parameter grids and initial hyperparameters for the two-stage network search.
SEARCH_GRIDS = (
    {"batch_size": (20, 40, 60, 80, 100), "max_epochs": (500, 1000, 1500)},
    {
        "hidden_layers": (1, 2),
        "neurons": (20, 30, 45, 60),
        "learning_rate": (0.001, 0.01),
    },
)
SEARCH_START = {
    "batch_size": 20,
    "max_epochs": 500,
    "hidden_layers": 1,
    "neurons": 30,
    "learning_rate": 0.001,
}

# The perceptron has no batch size or learning rate, so only its architecture is tuned.
SHAPE_GRID = {"hidden_layers": (1, 2), "neurons": (20, 30, 45, 60)}

# Number of points on a learning curve, and the minimum number of epochs between them.
CURVE_POINTS = 10
CURVE_EPOCHS = 5


def sample_perceptron(
    hidden_layers: int = 1, neurons: int = 45, max_epochs: int = 1500
) -> Perceptron:
    """Build a multilayer perceptron for the samples: 30 units, then ``hidden_layers`` layers of ``neurons`` units."""
    return Perceptron(
        (len(SAMPLE_FEATURES), 30, *[neurons] * hidden_layers, 2), max_epochs
    )


def sample_network(
    hidden_layers: int = 1,
    neurons: int = 45,
    learning_rate: float = 0.01,
    batch_size: int = 20,
    max_epochs: int = 1500,
    shards: int = Recipe.shards,
) -> Recipe:
    """Build a mini-batch training config for a ReLU network with the same layers as ``sample_perceptron``."""
    network = dense_network(
        len(SAMPLE_FEATURES), [30] + [neurons] * hidden_layers, classes=2
    )
    return Recipe(network, batch_size, max_epochs, learning_rate, shards=shards)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples_df = read_table(spark, data_dir, "binary_samples")
    return random_split(
        classifiers.binary_examples(samples_df, "sample_id", SAMPLE_FEATURES),
        "id",
        SPLIT_SEED,
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    examples_df = _load_examples(spark, data_dir)
    return examples_df.filter(F.col("split") == TRAIN), examples_df.filter(
        F.col("split") == TEST
    )


def _score_holdout(
    spark: SparkSession, data_dir: str, learner: Learner, max_rows: int | None = None
) -> DataFrame:
    train_df, test_df = _load_train_test(spark, data_dir)
    predictions_df = classifiers.fit_classifier(train_df, learner, max_rows).transform(
        test_df
    )
    return classifiers.binary_scores(predictions_df).withColumnRenamed(
        "id", "sample_id"
    )


def dense_network_fit(
    spark: SparkSession, data_dir: str, *, network: Learner | None = None
) -> DataFrame:
    """Train the dense network and score each held-out sample."""
    return _score_holdout(spark, data_dir, network or sample_perceptron())


def dense_network_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    max_epochs: int = 1500,
    epochs_per_leg: int = 15,
    output: str | None = None,
) -> DataFrame:
    """Train the dense network with resumable checkpoints, and score each checkpoint on the held-out samples."""
    train_df, test_df = _load_train_test(spark, data_dir)
    network = replace(
        sample_perceptron(max_epochs=max_epochs), epochs_per_leg=epochs_per_leg
    )
    return fit_with_checkpoints(
        train_df, network, output_folder(spark, output, "network_checkpoints")
    ).scores(test_df)


def decision_tree_fit(
    spark: SparkSession, data_dir: str, *, max_train_rows: int | None = None
) -> DataFrame:
    """Train an unpruned Gini decision tree and score each held-out sample."""
    return _score_holdout(spark, data_dir, classifiers.decision_tree(), max_train_rows)


def random_forest_fit(
    spark: SparkSession, data_dir: str, *, max_train_rows: int | None = None
) -> DataFrame:
    """Train a random forest of 100 unpruned trees and score each held-out sample."""
    return _score_holdout(spark, data_dir, classifiers.random_forest(), max_train_rows)


def binary_classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    max_train_rows: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train the network, a decision tree and a random forest on one holdout split and compare their test metrics."""
    learners = {
        "network": replace(sample_perceptron(), epochs_per_leg=10),
        "tree": classifiers.decision_tree(),
        "forest": classifiers.random_forest(),
    }
    output_dir = output_folder(spark, output, "classifiers")
    return compare_classifiers(
        _load_examples(spark, data_dir), learners, output_dir, max_train_rows
    )


def network_learning_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    network: Perceptron | Recipe | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train the dense network, write its loss and accuracy at ten evenly spaced points to CSV, and read them back."""
    network = network or replace(sample_perceptron(), epochs_per_leg=CURVE_EPOCHS)
    eval_interval = network.epochs_per_leg if isinstance(network, Perceptron) else 1
    learner = replace(
        network, min_epochs=max(network.min_epochs, CURVE_POINTS * eval_interval)
    )
    history = classifiers.fit_with_history(
        *_load_train_test(spark, data_dir), learner
    ).history
    points = [
        history[i * len(history) // CURVE_POINTS - 1]
        for i in range(1, CURVE_POINTS + 1)
    ]
    path = output_folder(spark, output, "network_history")
    write_history(spark, points, path)
    return read_history(spark, path)


def _run_search(
    spark: SparkSession,
    data_dir: str,
    search: Callable[[DataFrame], tuning.SearchResult],
    output: str | None,
) -> DataFrame:
    """Run a hyperparameter search on stratified folds of the training set, and save the refitted best model."""
    train_df, _ = _load_train_test(spark, data_dir)
    folds_df = materialise(
        balanced_folds(train_df, "id", FOLDS, FOLD_SEED, stratify="label"), "folds"
    )
    search_result = search(folds_df)
    save_model(spark, search_result.model, output_folder(spark, output, "best_model"))
    *param_cols, accuracies_col, mean_col, std_col, is_best_col = (
        search_result.results.columns
    )
    train_rows = F.lit(folds_df.count()).cast("long").alias("train_rows")
    return search_result.results.select(
        *param_cols, train_rows, accuracies_col, mean_col, std_col, is_best_col
    )


def network_staged_search(
    spark: SparkSession,
    data_dir: str,
    *,
    build: Callable[..., Learner] = sample_network,
    grids: Sequence[tuning.Grid] = SEARCH_GRIDS,
    start: Mapping[str, object] = SEARCH_START,
    output: str | None = None,
) -> DataFrame:
    """Tune the mini-batch network with a two-stage cross-validated grid search, and save the refitted best model."""
    search = partial(
        tuning.staged_search, build=build, grids=grids, folds=FOLDS, start=start
    )
    return _run_search(spark, data_dir, search, output)


def perceptron_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: tuning.Grid = SHAPE_GRID,
    parallelism: int = tuning.PARALLELISM,
    output: str | None = None,
) -> DataFrame:
    """Tune the perceptron's architecture, cross-validating folds in parallel, and save the refitted best model."""
    search = partial(
        tuning.grid_search,
        build=sample_perceptron,
        grid=grid,
        folds=FOLDS,
        parallelism=parallelism,
    )
    return _run_search(spark, data_dir, search, output).drop("stage")
