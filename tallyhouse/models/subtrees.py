"""Decision trees and random forests for large datasets: top levels train across the cluster, each subtree in one task.

The deep levels of an unpruned tree have many nodes with few rows each. Aggregating their histograms across tasks costs
far more than shuffling those rows once, so only large nodes are split from aggregated histograms, one level of all
trees per pass. The binned rows are then shuffled by the node they reached, and each node's subtree is grown locally
(Panda et al., 2009). The trees are stored in a table, and rows are shuffled to them for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import argmax
from tallyhouse.models.estimators import get_param
from tallyhouse.operators.blocks import (
    BLOCK_SCHEMA,
    LARGE_ROWS,
    Block,
    Parts,
    map_blocks,
    serialise_blocks,
    map_blocks_by_key,
    materialise_blocks,
    replicate_blocks,
    deserialise_blocks,
)
from tallyhouse.operators.partials import add_up, as_matrix, reduce_partitions
from tallyhouse.operators.rows import append
from tallyhouse.runtime import (
    cached,
    materialise,
    scratch_tables,
    create_small_df,
    get_target_parallelism,
)

BLOCK_ROWS = 25_000

# Maximum number of resampled rows in a node whose subtree is grown by a single task.
SUBTREE_ROWS = 500_000

# Target shuffle size, which determines how many trees have their subtrees grown in one batch.
SHUFFLE_BYTES = 1 << 30

# As in MLlib, bin edges are quantiles of a sample of roughly this many rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

# Approximate number of tree nodes each scoring task holds in memory.
NODES_PER_TASK = 4_000_000

EDGES_FOLDER = "edges"

_FEATURE_SUBSET_STRATEGIES = {
    "auto": math.sqrt,
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda n: n / 3,
    "all": int,
}

# Training falls back to MLlib if any of these params has a different value.
_REQUIRED_PARAMS = {
    "impurity": "gini",
    "bootstrap": True,
    "subsamplingRate": 1.0,
    "minWeightFractionPerNode": 0.0,
}


def _get_subset_strategy(
    estimator: DecisionTreeClassifier | RandomForestClassifier,
) -> str:
    return (
        estimator.getFeatureSubsetStrategy()
        if isinstance(estimator, RandomForestClassifier)
        else "all"
    )


def supports_subtree_training(estimator: Estimator) -> bool:
    """Return whether the estimator is an unweighted Gini tree or bootstrapped forest whose bin indices fit in a byte."""
    return (
        isinstance(estimator, DecisionTreeClassifier | RandomForestClassifier)
        and all(
            get_param(estimator, name, value) == value
            for name, value in _REQUIRED_PARAMS.items()
        )
        and not estimator.isDefined("weightCol")
        and _get_subset_strategy(estimator) in _FEATURE_SUBSET_STRATEGIES
        and estimator.getMaxBins() <= 256
    )


class _TreeParams(NamedTuple):
    features: int
    classes: int
    bins: int
    tried: int
    max_depth: int
    min_rows: int
    min_gain: float
    seed: int
    bootstrap: bool = True


class _BinnedRows(NamedTuple):
    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    def at(self, indices: np.ndarray) -> _BinnedRows:
        return _BinnedRows(*[array.take(indices, axis=0) for array in self])


def _node_dtype(num_classes: int) -> np.dtype:
    """Return the dtype of a tree node. Rows with a bin above ``cut`` go to node ``left + 1``; leaves have ``left`` 0."""
    scalar_fields = [
        ("feature", "<i4"),
        ("left", "<i4"),
        ("cut", "<i2"),
        ("depth", "<i2"),
    ]
    return np.dtype([*scalar_fields, ("counts", "<f4", (num_classes,))])


def _find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the ID of the leaf that each binned row reaches."""
    leaf_ids = np.zeros(len(bins), np.int64)
    rows = np.arange(len(bins) if tree["left"][0] else 0)
    nodes = leaf_ids[rows]
    while len(rows):
        nodes = tree["left"][nodes] + (
            bins.take(rows * bins.shape[1] + tree["feature"][nodes])
            > tree["cut"][nodes]
        )
        leaf_ids[rows] = nodes
        active = np.flatnonzero(tree["left"][nodes])
        rows = rows[active]
        nodes = nodes[active].astype(np.int64)
    return leaf_ids


def _resample_block(
    block: tuple, block_id: int, tree_id: int, params: _TreeParams
) -> _BinnedRows:
    if not params.bootstrap:
        return _BinnedRows(*block, np.ones(len(block[1]), np.uint8))
    weights = (
        np.random.default_rng([params.seed, 0, tree_id, block_id])
        .poisson(size=len(block[1]))
        .astype(np.uint8)
    )
    return _BinnedRows(*block, weights).at(np.flatnonzero(weights))


def _sample_features(
    rng: np.random.Generator, num_nodes: int, params: _TreeParams
) -> np.ndarray:
    """Sample candidate split features, returning one column per node."""
    return (
        rng.random((num_nodes, params.features))
        .argsort(axis=1)[:, : params.tried]
        .T.copy()
    )


def _find_splittable_leaves(
    tree: np.ndarray, start: int, params: _TreeParams, row_threshold: int = 0
) -> np.ndarray:
    """Return impure leaves from index ``start`` that are under the depth limit and exceed ``row_threshold`` rows."""
    counts, depth, left = (tree[name][start:] for name in ("counts", "depth", "left"))
    is_impure = np.count_nonzero(counts, axis=1) > 1
    return start + np.flatnonzero(
        is_impure
        & (left == 0)
        & (depth < params.max_depth)
        & (counts.sum(axis=1) > row_threshold)
    )


def _filter_rows_in_nodes(
    rows: _BinnedRows, leaf_ids: np.ndarray, nodes: np.ndarray, tree: np.ndarray
) -> tuple[_BinnedRows, np.ndarray]:
    """Return the rows assigned to any of ``nodes``, and the position of each row's node in ``nodes``."""
    position_by_node = np.full(len(tree), -1)
    position_by_node[nodes] = np.arange(len(nodes))
    node_positions = position_by_node[leaf_ids]
    matched_indices = np.flatnonzero(node_positions >= 0)
    return rows.at(matched_indices), node_positions[matched_indices]


def _build_histograms(
    rows: _BinnedRows,
    node_positions: np.ndarray,
    candidates: np.ndarray,
    params: _TreeParams,
) -> Iterator[np.ndarray]:
    """Yield resampled row counts by class, bin and node for each row of features in ``candidates``."""
    shape = params.classes, params.bins, np.int64(candidates.shape[1])
    row_offsets = np.arange(len(node_positions)) * params.features
    weights = rows.draws.astype(float)
    base_indices = rows.labels * (shape[1] * shape[2]) + node_positions
    for features in candidates:
        flat_indices = (
            base_indices
            + rows.bins.take(row_offsets + features[node_positions]) * shape[2]
        )
        yield np.bincount(flat_indices, weights, math.prod(shape)).reshape(shape)


def _split_nodes(
    tree: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    histograms: Iterable[np.ndarray],
    params: _TreeParams,
) -> np.ndarray:
    """Return the tree with two children appended for each of ``nodes`` that has a split reducing Gini impurity."""
    positions = np.arange(len(nodes))
    best_gains = np.zeros(len(nodes))
    children = np.zeros((len(nodes), 2), tree.dtype)
    for features, histogram in zip(candidates, histograms):
        left_counts = histogram.cumsum(axis=1)
        counts = left_counts[:, -1:]
        n_left = left_counts.sum(axis=0)
        n_total, n_right = n_left[-1], n_left[-1] - n_left
        gains = np.square(left_counts * n_total - counts * n_left).sum(
            axis=0
        ) / np.maximum(n_left * n_right * (n_total * n_total), 1)
        gains *= np.minimum(n_left, n_right) >= params.min_rows
        split_bins = gains.argmax(axis=0)
        improved = np.flatnonzero(gains[split_bins, positions] > best_gains)
        best_gains[improved] = gains[split_bins[improved], improved]
        tree["feature"][nodes[improved]], tree["cut"][nodes[improved]] = (
            features[improved],
            split_bins[improved],
        )
        tree["counts"][nodes] = counts[:, 0].T
        children["counts"][improved, 0] = left_counts[
            :, split_bins[improved], improved
        ].T
        children["counts"][improved, 1] = (
            counts[:, 0, improved] - left_counts[:, split_bins[improved], improved]
        ).T
    children["depth"] = tree["depth"][nodes, None] + 1
    split_positions = np.flatnonzero((best_gains > 0) & (best_gains >= params.min_gain))
    tree["left"][nodes[split_positions]] = len(tree) + 2 * np.arange(
        len(split_positions)
    )
    return np.concatenate([tree, children[split_positions].ravel()])


def _grow_subtree(
    rows: _BinnedRows, depth: int, rng: np.random.Generator, params: _TreeParams
) -> np.ndarray:
    """Grow the full subtree of a node at ``depth`` from all of its rows."""
    tree, nodes, node_positions = (
        np.zeros(1, _node_dtype(params.classes)),
        np.arange(1),
        np.zeros(len(rows.bins), np.int64),
    )
    tree["depth"] = depth
    while len(nodes):
        candidates = _sample_features(rng, len(nodes), params)
        level_start = len(tree)
        tree = _split_nodes(
            tree,
            nodes,
            candidates,
            _build_histograms(rows, node_positions, candidates, params),
            params,
        )
        feature, split_bin, left = (
            tree[name][nodes][node_positions] for name in ("feature", "cut", "left")
        )
        goes_right = (
            rows.bins.take(np.arange(len(node_positions)) * params.features + feature)
            > split_bin
        ) & (left > 0)
        nodes = _find_splittable_leaves(tree, level_start, params)
        rows, node_positions = _filter_rows_in_nodes(
            rows, left + goes_right, nodes, tree
        )
    return tree


def _grow_top_levels(
    binned_df: DataFrame,
    num_tasks: int,
    num_trees: int,
    row_threshold: int,
    params: _TreeParams,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grow each tree until no splittable leaf exceeds ``row_threshold`` rows; return it with its splittable leaves."""
    top_trees = [np.zeros(1, _node_dtype(params.classes)) for _ in range(num_trees)]
    rng = np.random.default_rng([params.seed, 1])
    large_nodes = dict.fromkeys(range(num_trees), np.arange(1))

    def build_partition_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tuple[int, tuple]]:
        sums = {}
        for block_id, _, block in deserialise_blocks(batches):
            for tree_id, (nodes, candidates) in level.items():
                rows = _resample_block(block, block_id, tree_id, params)
                rows, node_positions = _filter_rows_in_nodes(
                    rows,
                    _find_leaves(top_trees[tree_id], rows.bins),
                    nodes,
                    top_trees[tree_id],
                )
                sums[tree_id] = add_up(
                    sums.get(tree_id, [0] * params.tried),
                    _build_histograms(rows, node_positions, candidates, params),
                )
        return sums.items()

    while level := {
        tree_id: (nodes, _sample_features(rng, len(nodes), params))
        for tree_id, nodes in large_nodes.items()
        if len(nodes)
    }:
        histogram_bytes = (
            8
            * params.classes
            * params.bins
            * sum(candidates.size for _, candidates in level.values())
        )
        for tree_id, histograms in reduce_partitions(
            binned_df,
            build_partition_histograms,
            add_up,
            num_tasks,
            histogram_bytes,
            repeated=True,
        ).items():
            level_start, top_trees[tree_id] = len(top_trees[tree_id]), _split_nodes(
                top_trees[tree_id], *level[tree_id], histograms, params
            )
            large_nodes[tree_id] = _find_splittable_leaves(
                top_trees[tree_id], level_start, params, row_threshold
            )
    return [
        (
            tree,
            np.setdiff1d(
                _find_splittable_leaves(tree, 1, params),
                _find_splittable_leaves(tree, 1, params, row_threshold),
            ),
        )
        for tree in top_trees
    ]


def _complete_trees(
    binned_df: DataFrame,
    top_trees: dict[int, tuple[np.ndarray, np.ndarray]],
    params: _TreeParams,
) -> DataFrame:
    """Grow and attach the remaining subtrees. Return one block per tree, with its node count in ``part``."""
    spark = binned_df.sparkSession
    roots = [
        (tree_id, node)
        for tree_id, (_, nodes) in top_trees.items()
        for node in nodes.tolist()
    ]
    key_by_root = {root: key for key, root in enumerate(roots)}

    def partition_by_subtree(block_id: int, _: int, block: tuple) -> Iterator[Block]:
        for tree_id, (tree, nodes) in top_trees.items():
            rows = _resample_block(block, block_id, tree_id, params)
            leaf_ids = _find_leaves(tree, rows.bins).astype(
                np.min_scalar_type(len(tree))
            )
            indices_by_node = np.split(
                leaf_ids.argsort(kind="stable"),
                np.bincount(leaf_ids, minlength=len(tree)).cumsum(),
            )
            yield from (
                (key_by_root[tree_id, node], block_id, rows.at(indices_by_node[node]))
                for node in nodes
                if len(indices_by_node[node])
            )

    def fit_subtree(key: int, parts: Parts) -> Iterator[Block]:
        (tree_id, node), rows = roots[key], _BinnedRows(
            *map(np.concatenate, zip(*[payload for _, payload in parts]))
        )
        rng = np.random.default_rng([params.seed, 2, tree_id, node])
        yield tree_id, node, _grow_subtree(
            rows, top_trees[tree_id][0]["depth"][node], rng, params
        )

    def attach_subtrees(tree_id: int, parts: Parts) -> Iterator[Block]:
        node_arrays = [next(parts)[1]]
        for node, subtree in parts:
            subtree["left"][subtree["left"] > 0] += sum(map(len, node_arrays)) - 1
            node_arrays[0][node] = subtree[0]
            node_arrays.append(subtree[1:])
        yield tree_id, sum(map(len, node_arrays)), np.concatenate(node_arrays)

    max_tasks = 4 * spark.sparkContext.defaultParallelism
    subtrees_df = map_blocks_by_key(
        map_blocks(binned_df, partition_by_subtree),
        fit_subtree,
        max(min(len(roots), max_tasks), 1),
    )
    top_blocks = pa.Table.from_batches(
        serialise_blocks((tree_id, 0, tree) for tree_id, (tree, _) in top_trees.items())
    )
    return map_blocks_by_key(
        subtrees_df.union(spark.createDataFrame(top_blocks)),
        attach_subtrees,
        min(len(top_trees), max_tasks // 4),
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for at most ``max_bins`` roughly equal-frequency bins, as midpoints between adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        split_indices = np.unique(
            np.searchsorted(
                counts.cumsum(), len(values) * np.arange(1, max_bins) / max_bins
            ).clip(max=split_indices[-1])
        )
    return distinct[split_indices] / 2 + distinct[split_indices + 1] / 2


def _bin_features(features: pa.ListArray, edges: Sequence[np.ndarray]) -> np.ndarray:
    columns = zip(edges, as_matrix(features).T, strict=True)
    return np.stack(
        [
            np.searchsorted(feature_edges, values).astype(np.uint8)
            for feature_edges, values in columns
        ],
        axis=1,
    )


@dataclass(frozen=True)
class TableForest:
    """A forest whose ``trees`` are stored as a DataFrame of blocks and split each feature at its bin ``edges``."""

    trees: DataFrame
    edges: list[np.ndarray]
    classes: int

    def _probabilities(self, df: DataFrame) -> DataFrame:
        """Compute class probabilities. Each task loads one group of trees and streams one shard of the binned rows."""
        spark = df.sparkSession
        edges = self.edges
        num_classes = self.classes
        num_trees, num_nodes = self.trees.agg(F.count("*"), F.sum("part")).first()
        num_cores = spark.sparkContext.defaultParallelism
        num_groups = min(num_trees, max(math.ceil(num_nodes / NODES_PER_TASK), 4))
        num_shards = max(num_cores // num_groups, 2)

        def build_binned_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            payloads = (
                (batch["_row"].to_numpy(), _bin_features(batch[1], edges))
                for batch in batches
                if len(batch)
            )
            return serialise_blocks((0, ids[0], (ids, bins)) for ids, bins in payloads)

        def score_blocks(key: int, parts: Parts) -> Iterator[Block]:
            trees = []
            for part, payload in parts:
                if part < 0:
                    trees.append(payload)
                    continue
                ids, bins = payload
                leaf_counts = (
                    tree["counts"][_find_leaves(tree, bins)].astype(float)
                    for tree in trees
                )
                yield part, key, (
                    ids,
                    sum(
                        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                        for counts in leaf_counts
                    ),
                )

        def average_votes(votes: pa.Table) -> pa.Table:
            partials = [
                payload
                for _, _, payload in deserialise_blocks(
                    votes.sort_by("part").to_batches()
                )
            ]
            sums = sum(partial_sum for _, partial_sum in partials)
            means = sums / sums.sum(axis=1, keepdims=True)
            offsets = np.arange(0, sums.size + 1, num_classes, np.int32)
            return pa.table(
                {
                    "_row": partials[0][0],
                    "probabilities": pa.ListArray.from_arrays(offsets, means.ravel()),
                }
            )

        trees_df = replicate_blocks(
            self.trees.withColumn("part", -1 - F.col("key")),
            f"key % {num_groups}",
            num_shards,
            num_groups,
        )
        binned_df = replicate_blocks(
            df.mapInArrow(build_binned_blocks, BLOCK_SCHEMA),
            f"pmod(xxhash64(part), {num_shards}) * {num_groups}",
            num_groups,
        )
        votes_df = map_blocks_by_key(
            trees_df.union(binned_df), score_blocks, num_groups * num_shards
        )
        return votes_df.groupBy("key").applyInArrow(
            average_votes, "_row bigint, probabilities array<double>"
        )

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add per-class ``probabilities``, averaged over all trees, and a ``prediction`` column."""
        with scratch_tables(df.sparkSession) as retain:
            indexed_df = retain(
                materialise(
                    df.withColumn("_row", F.monotonically_increasing_id()),
                    "forest-input",
                )
            )
            probabilities_df = retain(
                materialise(
                    self._probabilities(indexed_df.select("_row", features_col)),
                    "pooled-votes",
                )
            )
        return (
            indexed_df.join(probabilities_df.hint("merge"), "_row")
            .drop("_row")
            .withColumn("prediction", argmax("probabilities"))
        )

    def save(self, path: str) -> None:
        """Save the forest with its nodes as raw bytes. Fail without writing if ``path`` already exists."""

        def encode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_id, _, tree in deserialise_blocks(batches):
                yield pa.record_batch({"tree": [tree_id], "nodes": [tree.tobytes()]})

        self.trees.mapInArrow(encode_trees, "tree bigint, nodes binary").write.options(
            **LARGE_ROWS
        ).parquet(path)
        metadata = [
            ([feature_edges.tolist() for feature_edges in self.edges], self.classes)
        ]
        metadata = create_small_df(
            self.trees.sparkSession, metadata, "edges array<array<double>>, classes int"
        )
        metadata.write.parquet(f"{path}/{EDGES_FOLDER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TableForest:
        """Load a saved forest from ``path``."""
        edges, num_classes = spark.read.parquet(f"{path}/{EDGES_FOLDER}").first()

        def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                tree = np.frombuffer(row["nodes"], _node_dtype(num_classes))
                yield from serialise_blocks([(row["tree"], len(tree), tree)])

        trees_df = spark.read.parquet(f"{path}/part-*").mapInArrow(
            decode_trees, BLOCK_SCHEMA
        )
        return cls(trees_df, [*map(np.array, edges)], num_classes)


def fit_by_subtrees(
    train_df: DataFrame,
    num_rows: int,
    estimator: DecisionTreeClassifier | RandomForestClassifier,
) -> TableForest:
    """Fit a forest on ``num_rows`` examples using the estimator's params, and materialise the trees to shared storage.

    A decision tree is treated as a single-tree forest that uses every row once and considers every feature per split.
    """
    spark = train_df.sparkSession
    num_trees = get_param(estimator, "numTrees", 1)
    sample_df = train_df.filter(
        F.pmod(
            F.xxhash64("id", "features"),
            F.lit(math.ceil(num_rows / BIN_EDGE_SAMPLE_ROWS)),
        )
        == 0
    )
    sample = (
        sample_df.select("features").toArrow()
        or train_df.select("features").limit(BIN_EDGE_SAMPLE_ROWS).toArrow()
    )
    edges = [
        _compute_bin_edges(values, estimator.getMaxBins())
        for values in as_matrix(sample[0].combine_chunks()).T
    ]
    params = _TreeParams(
        features=len(edges),
        classes=int(train_df.agg(F.max("label")).first()[0]) + 1,
        bins=max(map(len, edges)) + 1,
        tried=max(
            math.ceil(
                _FEATURE_SUBSET_STRATEGIES[_get_subset_strategy(estimator)](len(edges))
            ),
            1,
        ),
        max_depth=estimator.getMaxDepth(),
        min_rows=estimator.getMinInstancesPerNode(),
        min_gain=estimator.getMinInfoGain() if estimator.getMaxDepth() else math.inf,
        seed=estimator.getSeed() % 2**63,
        bootstrap=isinstance(estimator, RandomForestClassifier),
    )

    def build_binned_block(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        features, labels = (
            column.combine_chunks()
            for column in group.sort_by("id").select(["features", "label"])
        )
        labels = labels.to_numpy(zero_copy_only=False)
        if not (
            np.isfinite(as_matrix(features)).all()
            and np.isin(labels, range(params.classes)).all()
        ):
            raise ValueError(
                "Features must be finite, and labels whole numbers from 0."
            )
        block = _bin_features(features, edges), labels.astype(
            np.min_scalar_type(params.classes)
        )
        return pa.Table.from_batches(serialise_blocks([(key[0].as_py(), 0, block)]))

    num_blocks = math.ceil(num_rows / BLOCK_ROWS)
    num_tasks = min(num_blocks, get_target_parallelism(spark))
    trees_per_batch = max(SHUFFLE_BYTES // (num_rows * (params.features + 2)), 1)
    keyed_df = train_df.select(
        "id",
        "features",
        "label",
        F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("number"),
    )
    blocks_df = keyed_df.groupBy("number").applyInArrow(
        build_binned_block, BLOCK_SCHEMA
    )
    with cached(
        blocks_df.repartitionById(num_tasks, (F.col("key") % num_tasks).cast("int"))
    ) as binned_df:
        top_trees = list(
            enumerate(
                _grow_top_levels(
                    binned_df,
                    num_tasks,
                    num_trees,
                    min(SUBTREE_ROWS, num_rows // 2),
                    params,
                )
            )
        )
        with scratch_tables(spark) as retain:
            tree_batches = (
                dict(top_trees[start : start + trees_per_batch])
                for start in range(0, num_trees, trees_per_batch)
            )
            tree_dfs = [
                retain(
                    materialise_blocks(
                        _complete_trees(binned_df, batch, params), "trees"
                    )
                )
                for batch in tree_batches
            ]
    return TableForest(append(tree_dfs), edges, params.classes)
