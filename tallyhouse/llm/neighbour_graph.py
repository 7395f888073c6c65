"""NN-descent: build an approximate k-nearest-neighbour graph by iteratively comparing neighbours of neighbours.

Each step combines forward and reverse edges to form every node's neighbourhood, compares the members of each
neighbourhood pairwise, and merges the resulting candidates into their neighbour lists. Neighbourhoods have a
fixed size, so the cost per node is independent of the graph size. They are hash-partitioned into blocks, and a
vector is shuffled once to each block that needs it, so at most once per neighbourhood it belongs to. Partitioning
does not affect the result. The first step uses random-hyperplane cells (LSH buckets) as neighbourhoods.

An entry is *new* for one step after it is added to a list (Dong, Charikar and Li, 2011). Pairs of old members have
already been compared and are skipped, and a neighbourhood with no new member shuffles no vectors. The cost of a
step therefore scales with the number of updates in the previous one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    list_lengths,
    list_values,
    positions_in_runs,
    find_run_starts,
)
from tallyhouse.llm.hyperplanes import Hyperplanes
from tallyhouse.llm.vectors import Metric, to_matrix
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, release_materialised, get_target_parallelism

# Maximum number of vector elements (nodes x dimensions) per block. To keep all tasks busy,
# a step may use smaller blocks, down to MIN_BLOCK_NODES nodes.
BLOCK_CELLS = 1 << 18
MIN_BLOCK_NODES = 512

_RANDOM_TABLES = 2
_COMPARISON_BATCH_CELLS = 1 << 21

# Number of blocks one task routes a node to. Copies written together compress well, and hub nodes still span tasks.
_ROUTING_GROUP_SIZE = 16

# Stored distances are only used for ranking, so this many of the 52 mantissa bits are dropped before the shuffle.
_DROPPED_BITS = 40


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building a neighbour graph.

    Each neighbour list holds the ``neighbours`` nearest nodes found. Those within ``radius`` are *links*. A list
    full of links doubles in size, up to ``max_neighbours``, after which it holds a random sample of them.
    Iteration continues while links are being added, and otherwise until a step updates at most the fraction
    ``settled`` of all entries or ``max_steps`` is reached. ``tables`` sets of hyperplanes seed the graph.
    """

    metric: Metric
    neighbours: int = 24
    radius: float = -1.0
    max_neighbours: int = 64
    tables: int = 16
    max_steps: int = 5
    settled: float = 0.02

    def __post_init__(self):
        if not 2 <= self.neighbours <= self.max_neighbours:
            raise ValueError(
                "A list needs at least 2 neighbours, and at most max_neighbours."
            )


def block_count(nodes: int, dimensions: int) -> int:
    """Return the number of blocks needed for ``nodes`` vectors of the given dimensionality."""
    return max(math.ceil(nodes * max(dimensions, 64) / BLOCK_CELLS), 1)


def group_with_fresh_aliases(rows: DataFrame, *keys: str) -> GroupedData:
    """Re-alias and group one side of a cogroup, as Spark rejects columns shared by both sides as ambiguous."""
    return rows.toDF(*rows.columns).groupBy(*keys)


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a well-mixed 31-bit hash of each id."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (
        (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(33)
    ).astype(np.int64)


def _dense_ranks(ids: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each id."""
    encoded = pa.array(ids).dictionary_encode()
    return encoded.dictionary.to_numpy().argsort().argsort()[encoded.indices.to_numpy()]


def _select_neighbours(
    node: np.ndarray, other: np.ndarray, distance: np.ndarray, descent: NNDescentConfig
) -> tuple[np.ndarray, ...]:
    """Deduplicate candidate edges and keep each node's best, ordered by node with links first, then the nearest."""
    node_rank = _dense_ranks(node)
    selected = np.unique(node_rank << 32 | _dense_ranks(other), return_index=True)[1]
    node_rank = node_rank[selected]
    node = node[selected]
    other = other[selected]
    distance = distance[selected]
    is_link = distance <= descent.radius
    # The high bits of a non-negative double sort in the same order as its value.
    distance_key = 1 << 39 | np.abs(distance).view(np.int64) >> 24
    priority = np.where(is_link, hash_ids(hash_ids(node) ^ other), distance_key)
    order = (node_rank << 40 | priority).argsort(kind="stable")
    sizes = _neighbour_list_sizes(np.bincount(node_rank, is_link), descent)
    selected = order[positions_in_runs(np.bincount(node_rank)) < sizes[node_rank]]
    return node[selected], other[selected], distance[selected]


def _neighbour_list_sizes(links: np.ndarray, descent: NNDescentConfig) -> np.ndarray:
    sizes = np.full(len(links), descent.neighbours)
    while (saturated := (links >= sizes) & (sizes < descent.max_neighbours)).any():
        sizes[saturated] = np.minimum(2 * sizes[saturated], descent.max_neighbours)
    return sizes


def _to_adjacency_lists(
    node: np.ndarray, other: np.ndarray, distance: np.ndarray
) -> dict[str, pa.Array]:
    starts = find_run_starts(node)
    lengths = np.diff(starts, append=len(node))
    return {
        "node": node[starts],
        "neighbours": to_list_array(other, lengths),
        "distances": to_list_array(distance, lengths),
    }


def _quantise_distances(distance: np.ndarray, radius: float) -> np.ndarray:
    """Quantise to 12 mantissa bits for compression. Links round down and others up, so none crosses ``radius``."""
    high_bits = (np.abs(distance).view(np.int64) >> _DROPPED_BITS) + (
        (distance > radius) & np.isfinite(distance)
    )
    return (high_bits << _DROPPED_BITS).view(np.float64)


def _propose_neighbours(
    members: pa.Table, descent: NNDescentConfig, seed: int
) -> pa.Table:
    """Compare pairs in each of a block's neighbourhoods and return the candidates within each member's ``bound``."""
    nodes = members["node"].to_numpy()
    bounds = members["bound"].to_numpy()
    vectors = descent.metric.prepare(to_matrix(members["vector"]))
    routes = pa.chunked_array([*members["new_in"].chunks, *members["old_in"].chunks])
    pivots = list_values(routes)
    rows = np.repeat(np.tile(np.arange(len(nodes)), 2), list_lengths(routes))
    order = np.lexsort((hash_ids(nodes[rows] + seed), pivots))
    width = 2 * descent.neighbours + 1
    column = (
        positions_in_runs(np.diff(find_run_starts(pivots[order]), append=len(order)))
        % width
    )
    grid = np.full((np.count_nonzero(column == 0), width), -1)
    is_new = np.zeros(grid.shape, bool)
    grid_indices = (np.cumsum(column == 0) - 1, column)
    grid[grid_indices], is_new[grid_indices] = (
        rows[order],
        order < list_lengths(members["new_in"]).sum(),
    )

    candidates = []
    num_batches = math.ceil(
        grid.size * (width + vectors.shape[1]) / _COMPARISON_BATCH_CELLS
    )
    for batch, batch_is_new in zip(
        *[
            np.array_split(matrix, min(num_batches, len(grid)))
            for matrix in (grid, is_new)
        ]
    ):
        distances = descent.metric.between(*[vectors[batch]] * 2)
        is_valid = (
            (batch >= 0)[:, :, None]
            & (batch >= 0)[:, None, :]
            & (batch[:, :, None] != batch[:, None, :])
        )
        is_valid &= batch_is_new[:, :, None] | batch_is_new[:, None, :]
        group, member, other = np.nonzero(
            is_valid & (distances <= bounds[batch][:, :, None])
        )
        candidates.append(
            _select_neighbours(
                nodes[batch[group, member]],
                nodes[batch[group, other]],
                distances[group, member, other],
                descent,
            )
        )
    node, other, distance = _select_neighbours(
        *map(np.concatenate, zip(*candidates)), descent
    )
    return pa.table(
        _to_adjacency_lists(node, other, _quantise_distances(distance, descent.radius))
    )


def _merge_proposals(
    current: pa.Table, proposed: pa.Table, descent: NNDescentConfig
) -> pa.Table:
    """Merge proposals into a block's neighbour lists and count the updates to each list."""
    current = current.sort_by("node")
    nodes = current["node"].to_numpy()
    combined = pa.concat_tables(
        [current.select(["node", "neighbours", "distances"]), proposed],
        promote_options="default",
    )
    row = np.repeat(
        nodes.searchsorted(combined["node"].to_numpy()),
        list_lengths(combined["neighbours"]),
    )
    other = list_values(combined["neighbours"])
    distance = list_values(combined["distances"])
    existing_keys = (row << 31 | hash_ids(other))[
        : len(list_values(current["neighbours"]))
    ]

    node, other, distance = _select_neighbours(nodes[row], other, distance, descent)
    row = nodes.searchsorted(node)

    def count_per_node(selected: np.ndarray | slice) -> np.ndarray:
        return np.bincount(row[selected], minlength=len(nodes))

    is_link = distance <= descent.radius
    is_new = ~np.isin(row << 31 | hash_ids(other), existing_keys)
    lengths = count_per_node(slice(None))
    links = count_per_node(is_link)
    max_distance = np.full(len(nodes), descent.radius)
    np.maximum.at(max_distance, row, distance)
    return pa.table(
        {
            "node": nodes,
            "vector": current["vector"],
            "neighbours": to_list_array(other, lengths),
            "distances": to_list_array(distance, lengths),
            "is_new": to_list_array(is_new, lengths),
            "links": links,
            "bound": np.where(
                lengths < _neighbour_list_sizes(links, descent), np.inf, max_distance
            ),
            "new_links": links - current["links"].to_numpy(),
            "renewed": count_per_node(~is_link & is_new),
        }
    )


def init_graph(points: DataFrame) -> DataFrame:
    """Create a graph with empty neighbour lists from rows of ``node`` and ``vector``."""
    return points.selectExpr(
        "node",
        "vector",
        "cast(array() AS array<bigint>) AS neighbours",
        "cast(array() AS array<double>) AS distances",
        "cast(array() AS array<boolean>) AS is_new",
        "0L AS links",
        "double('infinity') AS bound",
        "0L AS new_links",
        "0L AS renewed",
    )


def sample_neighbourhoods(graph: DataFrame, size: int, seed: int) -> DataFrame:
    """Return ``pivot``, ``node`` pairs: the pivot itself, about ``size`` forward and up to ``size`` reverse neighbours.

    Reverse neighbours are sampled within each task first, so a hub node does not become a hot key.
    A member ``is_new`` if its entry is new, or if its list is long enough that it may not have been sampled before.
    """
    entries = graph.selectExpr(
        "node AS owner",
        "size(neighbours) AS listed",
        "inline(arrays_zip(neighbours, is_new))",
    )
    edges = entries.selectExpr(
        "owner", "listed", "neighbours AS col", f"is_new OR listed > {size} AS is_new"
    )
    sample_hash = F.xxhash64("owner", "col", F.lit(seed))
    forward = edges.filter(F.pmod(sample_hash, F.col("listed")) < size).select(
        "owner", "col", "is_new"
    )
    ranked = edges.withColumn(
        "place", F.row_number().over(Window.partitionBy("col").orderBy(sample_hash))
    )
    reverse = ranked.filter(F.col("place") <= size).select("col", "owner", "is_new")
    self_edges = graph.selectExpr("node AS pivot", "node", "false AS is_new")
    return self_edges.union(forward).union(reverse)


def _filter_active_neighbourhoods(groups: DataFrame) -> DataFrame:
    """Keep only neighbourhoods with at least one new member."""
    has_new_member = F.max("is_new").over(Window.partitionBy("pivot"))
    return (
        groups.withColumn("has_news", has_new_member)
        .filter("has_news")
        .drop("has_news")
    )


def _hyperplane_cells(
    graph: DataFrame, nodes: int, dimensions: int, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Build initial neighbourhoods from random-hyperplane cells, plus fully random ones for connectivity."""
    planes = Hyperplanes.through(
        graph, nodes, dimensions, descent.metric, descent.tables, seed
    )

    def hash_bucket(num_buckets: Column | int, *salt: Column) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(seed), *salt), num_buckets)

    random_cells = F.array(
        *[hash_bucket(2**planes.bits, F.lit(table)) for table in range(_RANDOM_TABLES)]
    )
    cells = graph.select(
        "node", F.posexplode(F.concat(planes.cells("vector"), random_cells))
    )
    cells = cells.select("node", F.xxhash64("pos", "col").alias("cell"))
    split_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * descent.neighbours + 1)).alias("parts")
    )
    cells_with_splits = skew_safe_lookup(
        cells, split_counts.filter("parts > 1"), ["cell"]
    )
    pivot = F.xxhash64("cell", hash_bucket(F.col("parts"), F.col("cell")))
    return cells_with_splits.select(
        pivot.alias("pivot"), "node", F.lit(True).alias("is_new")
    )


def _step(
    graph: DataFrame,
    groups: DataFrame,
    blocks: int,
    descent: NNDescentConfig,
    seed: int,
) -> DataFrame:
    def assign_block(column: str) -> Column:
        return F.pmod(F.xxhash64(column), blocks).alias("block")

    def compare(members: pa.Table) -> pa.Table:
        return _propose_neighbours(members, descent, seed)

    def merge(current: pa.Table, proposed: pa.Table) -> pa.Table:
        return _merge_proposals(current, proposed, descent)

    # A route is bounded by the pivots in its block. Repartition first: map-side aggregation would enlarge the shuffle.
    salted = groups.select("*", assign_block("pivot")).withColumn(
        "salt", F.expr(f"block div {_ROUTING_GROUP_SIZE}")
    )
    routes = (
        salted.repartition("node", "salt")
        .groupBy("node", "salt", "block")
        .agg(
            F.expr("collect_set(pivot) FILTER (WHERE is_new) AS new_in"),
            F.expr("collect_set(pivot) FILTER (WHERE NOT is_new) AS old_in"),
        )
    )
    routes = routes.withColumn("old_in", F.array_except("old_in", "new_in")).drop(
        "salt"
    )
    members = skew_safe_lookup(
        graph.select("node", "vector", "bound"), routes, ["node"], "inner"
    )
    proposals = members.groupBy("block").applyInArrow(
        compare, graph.select("node", "neighbours", "distances").schema
    )
    current, proposed = (
        df.select("*", assign_block("node")).groupBy("block")
        for df in (graph, proposals)
    )
    return materialise(
        current.cogroup(proposed).applyInArrow(merge, graph.schema), "neighbour-graph"
    )


def descend(
    graph: DataFrame,
    nodes: int,
    dimensions: int,
    descent: NNDescentConfig,
    seed: int = 0,
) -> DataFrame:
    """Run NN-descent on a graph of ``nodes`` nodes, from ``init_graph`` or a previous call with a different seed.

    Each row has a ``node``, its ``vector``, and its ``neighbours`` with their approximate ``distances``; the first
    ``links`` of them are within the radius. Each step is materialised in the shared folder and the previous
    graph is then released, including the input graph.
    """
    blocks = max(
        block_count(nodes, dimensions),
        min(get_target_parallelism(graph.sparkSession), nodes // MIN_BLOCK_NODES),
    )
    groups = _hyperplane_cells(graph, nodes, dimensions, descent, seed)
    # Each node is in one cell per table, so more tables need more blocks to keep the block size constant.
    seed_blocks = blocks * math.ceil(
        (descent.tables + _RANDOM_TABLES) / (2 * descent.neighbours + 1)
    )
    for step in count():
        graph, previous_graph = (
            _step(graph, groups, blocks if step else seed_blocks, descent, seed + step),
            graph,
        )
        release_materialised(previous_graph)
        new_links, renewed = graph.agg(F.sum("new_links"), F.sum("renewed")).first()
        can_stop = (
            step >= descent.max_steps
            or (renewed or 0) <= descent.settled * nodes * descent.neighbours
        )
        if step and can_stop and not new_links:
            return graph
        groups = sample_neighbourhoods(graph, descent.neighbours, seed + step)
        # While updates outnumber nodes, nearly all neighbourhoods are active and filtering is not worth the cost.
        if (new_links or 0) + (renewed or 0) < nodes:
            groups = _filter_active_neighbourhoods(groups)
