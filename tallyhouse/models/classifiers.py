"""A common interface for fitting and applying perceptrons, network recipes and MLlib classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import binarize
from tallyhouse.functions.columns import quoted
from tallyhouse.models.descent import Recipe, Run
from tallyhouse.models.estimators import EstimatorModel, laid_out, get_param
from tallyhouse.models.features import numeric_vector
from tallyhouse.models.forest import fit_in_groups
from tallyhouse.models.perceptron import (
    Perceptron,
    final_model,
    fit_perceptrons,
    fit_with_curve,
)
from tallyhouse.models.subtrees import fit_by_subtrees, supports_subtree_training
from tallyhouse.models.training import (
    Classifier,
    Trained,
    train_networks,
    train_with_validation,
)
from tallyhouse.operators.sampling import sample_at_most
from tallyhouse.runtime import cached

Learner = Perceptron | Recipe | Estimator

# Each task sends a histogram per active tree node, so the overhead of small partitions outweighs their parallelism.
ROWS_PER_TASK = 50_000

# Fitted trees are collected and sent to every executor. An unpruned tree has about one node per ten rows. Forests
# are fitted in groups of about NODES_PER_GROUP nodes. No model, or single tree of a forest, may exceed MAX_TREE_NODES.
ROWS_PER_NODE = 10
NODES_PER_GROUP = 2_000_000
MAX_TREE_NODES = 50_000_000

# Above this row count, a forest or single tree is trained by subtrees, if its parameters allow, and never collected.
MLLIB_FOREST_ROWS = 50_000

SAMPLE_SEED = 7

# Unpruned Gini trees at MLlib's maximum depth. Each row's node ID is cached between levels and
# checkpointed to spark.checkpoint.dir every ten levels.
UNPRUNED_TREE_PARAMS = {
    "impurity": "gini",
    "maxDepth": 30,
    "maxBins": 32,
    "maxMemoryInMB": 256,
    "cacheNodeIds": True,
    "checkpointInterval": 10,
    "seed": 2021,
}


def decision_tree(**settings) -> DecisionTreeClassifier:
    """Create an unpruned tree that considers all features at each split; ``settings`` are MLlib parameters."""
    return DecisionTreeClassifier(**{**UNPRUNED_TREE_PARAMS, **settings})


def random_forest(**settings) -> RandomForestClassifier:
    """Create a forest of 100 unpruned trees using bootstrap samples and sqrt(n) candidate features per split."""
    return RandomForestClassifier(
        **{
            **UNPRUNED_TREE_PARAMS,
            "numTrees": 100,
            "featureSubsetStrategy": "sqrt",
            **settings,
        }
    )


def binary_examples(
    df: DataFrame, id_column: str, features: Sequence[str]
) -> DataFrame:
    """Return ``id``, ``features`` and ``label`` for rows with a 0/1 label and only finite features."""
    finite_condition = " AND ".join(
        f"abs({quoted(name)}) < double('inf')" for name in features
    )
    return df.filter(f"label IN (0, 1) AND {finite_condition}").select(
        F.col(id_column).alias("id"),
        numeric_vector(features).alias("features"),
        F.col("label").cast("int"),
    )


def _trees_per_group(estimator: Estimator, rows: int) -> int | None:
    """Return the number of trees per group, or None if no grouping is needed. Raise if the model is too large."""
    if not estimator.hasParam("minInstancesPerNode"):
        return None
    max_leaves = min(
        rows // get_param(estimator, "minInstancesPerNode"),
        1 << get_param(estimator, "maxDepth"),
    )
    nodes_per_tree = max(min(rows // ROWS_PER_NODE, 2 * max_leaves), 1)
    if (
        num_nodes := nodes_per_tree * get_param(estimator, "maxIter", 1)
    ) > MAX_TREE_NODES:
        raise ValueError(
            f"On {rows:,} rows this model would have about {num_nodes:,} nodes in one piece, and the limit is "
            f"{MAX_TREE_NODES:,}. Set max_train_rows, raise minInstancesPerNode or lower maxDepth."
        )
    group_size = max(NODES_PER_GROUP // nodes_per_tree, 1)
    return group_size if group_size < get_param(estimator, "numTrees", 1) else None


def fit_classifier(
    train: DataFrame, learner: Learner, max_train_rows: int | None = None
) -> Classifier:
    """Fit a classifier on all examples, or on a sample of at most ``max_train_rows`` if set.

    The result depends on example IDs, not on the storage layout or the cluster. The learner is not mutated.
    """
    train = sample_at_most(train, max_train_rows, "id", SAMPLE_SEED)
    if isinstance(learner, Perceptron):
        return final_model(*fit_perceptrons(train, [learner]))
    if isinstance(learner, Recipe):
        return train_networks(train.select("id", "features", "label"), [Run(learner)])[
            0
        ].model
    row_count = train.count()
    if not row_count:
        raise ValueError("There are no examples to fit on.")
    group_size = _trees_per_group(learner, row_count)
    if row_count > MLLIB_FOREST_ROWS and supports_subtree_training(learner):
        return fit_by_subtrees(train, row_count, learner)
    with cached(laid_out(train, row_count / ROWS_PER_TASK)) as vectors_df:
        return (
            fit_in_groups(vectors_df, learner, group_size)
            if group_size
            else EstimatorModel(learner.fit(vectors_df))
        )


def fit_with_history(
    train: DataFrame, validation: DataFrame, network: Perceptron | Recipe
) -> Trained:
    """Fit a network on ``train`` and record its learning curves. ``validation`` is used only for evaluation."""
    if isinstance(network, Perceptron):
        return fit_with_curve(train, validation, network)
    return train_with_validation(train, validation, [network])[0]


def binary_scores(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``id``, ``label``, the positive-class probability as ``score``, and a 0/1 ``prediction``."""
    score = F.col("probabilities")[1]
    return scored_df.select(
        "id",
        "label",
        score.alias("score"),
        binarize(score, threshold).alias("prediction"),
    )
