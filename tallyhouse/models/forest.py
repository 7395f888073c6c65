"""Random forests too large for one process, fitted, saved and applied one group of trees at a time.

Trees are independent, so a forest is equivalent to several smaller forests with different seeds.
Each group is an MLlib forest fitted on all rows using the whole cluster. Spark aggregates the groups' votes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import argmax
from tallyhouse.models.estimators import EstimatorModel
from tallyhouse.operators.rows import append
from tallyhouse.runtime import materialise, scratch_tables, new_checkpoint_path
from tallyhouse.sinks.folders import glob_paths

GROUP_PREFIX = "trees-"


@dataclass(frozen=True)
class GroupedForest:
    """A forest stored as groups of trees under ``path``. Only one group is loaded at a time."""

    spark: SparkSession
    path: str

    @classmethod
    def store(
        cls,
        spark: SparkSession,
        groups: Iterable[RandomForestClassificationModel],
        path: str,
    ) -> GroupedForest:
        """Save each group under ``path`` as soon as it is produced."""
        for index, group in enumerate(groups):
            group.save(f"{path}/{GROUP_PREFIX}{index:05d}")
        return cls(spark, path)

    def groups(self) -> Iterator[RandomForestClassificationModel]:
        """Lazily load the groups, one at a time."""
        return map(
            RandomForestClassificationModel.load,
            glob_paths(self.spark, self.path, f"{GROUP_PREFIX}*"),
        )

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Add per-class ``probabilities``, averaged over all trees, and a ``prediction`` column."""
        with scratch_tables(self.spark) as retain:
            input_df = retain(
                materialise(
                    df.withColumn("_row", F.monotonically_increasing_id()),
                    "forest-input",
                )
            )
            vote_dfs, num_classes = [], 0
            for group in self.groups():
                scored_df = EstimatorModel(group).transform(
                    input_df.select("_row", column), column
                )
                vote_df = scored_df.select(
                    "_row", "probabilities", F.lit(group.getNumTrees).alias("trees")
                )
                vote_dfs.append(materialise(vote_df, "votes"))
                num_classes = group.numClasses
            means = F.array(
                *[
                    F.expr(f"sum(probabilities[{label}] * trees) / sum(trees)")
                    for label in range(num_classes)
                ]
            )
            averaged_df = retain(
                materialise(
                    append(vote_dfs).groupBy("_row").agg(means.alias("probabilities")),
                    "pooled-votes",
                )
            )
        return (
            input_df.join(averaged_df, "_row")
            .drop("_row")
            .withColumn("prediction", argmax("probabilities"))
        )


def fit_in_groups(
    vectors_df: DataFrame, forest: RandomForestClassifier, trees_per_group: int
) -> GroupedForest:
    """Fit the forest in groups using its parameters, saving each group to the shared checkpoint directory."""
    spark = vectors_df.sparkSession
    num_trees = forest.getNumTrees()
    groups = (
        forest.fit(
            vectors_df,
            {
                forest.numTrees: min(trees_per_group, num_trees - start),
                forest.seed: _group_seed(forest, start),
            },
        )
        for start in range(0, num_trees, trees_per_group)
    )
    return GroupedForest.store(spark, groups, new_checkpoint_path(spark, "forest"))


def _group_seed(forest: RandomForestClassifier, first_tree: int) -> int:
    """Derive a group's seed. MLlib adds the partition index to it, so seeds are widely spaced to avoid overlap."""
    return (forest.getSeed() + (first_tree << 32)) % 2**63
