"""Distributed connected components, labelling each node with the smallest node id in its component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    list_lengths,
    list_values,
    find_run_starts,
    rebatch_by_key,
)
from tallyhouse.llm.tables import with_merge_join_hint
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, release_materialised, scratch_tables

# Approximate number of edges that a task merges at a time.
EDGES_PER_BATCH = 1_000_000

_FOREST_SCHEMA = "node bigint, parent bigint, settled boolean"


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest with the same connectivity, rooted at the smallest node of each component."""
    nodes, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx, dst_idx = np.split(endpoint_idx, 2)
    root = np.arange(len(nodes))
    while len(src_idx):
        np.minimum.at(root, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src_idx] != root[dst_idx]
        src_idx = root[src_idx[is_unmerged]]
        dst_idx = root[dst_idx[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _to_forest_batch(src: np.ndarray, dst: np.ndarray, settled: bool) -> pa.RecordBatch:
    node, parent = build_star_forest(src, dst)
    return pa.record_batch(
        {"node": node, "parent": parent, "settled": np.full(len(node), settled)}
    )


def _contract_adjacency_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.repeat(batch["node"].to_numpy(), list_lengths(batch["neighbours"]))
        yield _to_forest_batch(nodes, list_values(batch["neighbours"]), settled=False)


def _hook_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        nodes = batch["node"].to_numpy()
        converged = (
            batch["grandparent"].null_count == len(find_run_starts(nodes)) == len(batch)
        )
        yield _to_forest_batch(
            nodes,
            pc.coalesce(batch["grandparent"], batch["parent"]).to_numpy(),
            converged,
        )


def connected_components(adjacency_lists: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every connected node except the smallest in each component.

    ``adjacency_lists`` has a ``node`` and a short array of its ``neighbours``; a node may have multiple rows. Each
    task first contracts its edges to a forest. Each iteration then redirects edges to the grandparent (pointer
    jumping) and merges each node's parents, until every node has a single parent that is a root. This takes about
    log(diameter) iterations. Rows are partitioned by child, so even very large components stay spread across tasks.
    """
    with scratch_tables(adjacency_lists.sparkSession) as retain:
        forest = materialise(
            adjacency_lists.select("node", "neighbours").mapInArrow(
                _contract_adjacency_lists, _FOREST_SCHEMA
            ),
            "forest",
        )
        while not forest.filter(~F.col("settled")).isEmpty():
            min_parents = (
                forest.groupBy("node")
                .agg(F.min("parent"))
                .toDF("parent", "grandparent")
            )
            by_child = skew_safe_lookup(
                forest.drop("settled"), with_merge_join_hint(min_parents), ["parent"]
            ).repartition("node")
            next_forest = materialise(
                by_child.sortWithinPartitions("node").mapInArrow(
                    _hook_trees, _FOREST_SCHEMA
                ),
                "forest",
            )
            release_materialised(forest)
            forest = next_forest
        return retain(forest).select("node", F.col("parent").alias("component_id"))


def with_components(nodes: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each ``node``, defaulting to its own id if no smaller node is reachable."""
    labelled = skew_safe_lookup(
        nodes, with_merge_join_hint(connected_components(adjacency_lists)), ["node"]
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "node"))
