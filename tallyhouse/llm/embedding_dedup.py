"""Detect near-duplicate embeddings with NN-descent.

Exact duplicates are collapsed into one node. NN-descent then refines a neighbour graph, doubling the size of any
neighbour list that is saturated with neighbours above the threshold; those neighbours become the links. A node whose
list is still saturated at the maximum size is *dense* (the ``crowded`` column), and the dense nodes of a component form
a *dense cluster*. Since their lists may be incomplete, each dense cluster is compared exactly with nearby nodes from
other components, any linked components are merged, and its links are then counted without being materialised.

A fixed-size audit measures recall by brute force on a sample of nodes. If too few of them have links, synthetic
probes are generated just within the threshold of the unlinked ones. While recall is too low, the graph is
reseeded with twice as many hyperplane LSH tables and refined further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.components import (
    connected_components,
    build_star_forest,
    with_components,
)
from tallyhouse.llm.hyperplanes import (
    Hyperplanes,
    cell_bits,
    centred_tables_needed,
    tables_needed,
)
from tallyhouse.llm.neighbour_graph import (
    NNDescentConfig,
    descend,
    group_with_fresh_aliases,
    init_graph,
)
from tallyhouse.llm.vectors import (
    COSINE,
    RecallError,
    deduplicate_vectors,
    draw_probes,
    to_matrix,
    deduplicate_by_id,
    unit_length,
    filter_valid_vectors,
)
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.operators.rows import append
from tallyhouse.runtime import (
    materialise,
    release_materialised,
    scratch_tables,
    create_small_df,
)

# Approximate number of rows on each side of a tile when comparing dense nodes with other nodes.
TILE_SIZE = 1024

# Initial seeding uses enough LSH tables, within these bounds, to miss a pair exactly at the threshold with this probability.
# The recall audit determines whether more are needed.
SEED_MISS_PROBABILITY = 0.01
INITIAL_TABLE_BOUNDS = (16, 128)

# Maximum probability that a node linked to a dense cluster shares no LSH cell with it.
DENSE_MISS_PROBABILITY = 0.001

# Minimum number of linked nodes for the recall audit. Synthetic probes cover any shortfall in the sample.
LINKED_PROBES = 256
_AUDIT_BATCH_CELLS = 1 << 21

# Safety margin for pruning, in radians. Much larger than any floating-point error in an angle.
_ANGLE_MARGIN = 1e-5


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _count_sparse_links(nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``linked`` (the neighbour's copy count) for both ends of each link between non-dense nodes."""
    sparse_nodes = nodes.filter(~F.col("crowded"))
    edges = sparse_nodes.select(
        "node", "copies", F.explode("neighbours").alias("other")
    )
    sparse_edges = skew_safe_lookup(
        edges,
        sparse_nodes.selectExpr("node AS other", "copies AS other_copies"),
        ["other"],
        "inner",
    )
    symmetric_edges = sparse_edges.selectExpr(
        "stack(2, node, other, other_copies, other, node, copies) AS (node, other, linked)"
    )
    return symmetric_edges.distinct().drop("other")


def _with_centroids(dense_nodes: DataFrame) -> DataFrame:
    """Add ``centre``, the unit-length centroid of each node's dense cluster, and the node's ``angle`` from it."""

    @F.arrow_udf("array<double>")
    def normalise(vectors: pa.Array) -> pa.Array:
        unit_vectors = unit_length(to_matrix(vectors))
        return to_list_array(
            unit_vectors.ravel(), np.full(len(unit_vectors), unit_vectors.shape[1])
        )

    normalised = dense_nodes.withColumn("unit", normalise("vector"))
    centroids = (
        normalised.select("component_id", F.posexplode("unit"))
        .groupBy("component_id", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("component_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
        )
    )
    # If the vectors cancel out, any direction works as the centroid, so use the first axis.
    unit_centroid = F.transform(
        "centre",
        lambda x, i: F.when(F.col("length") > 1e-9, x / F.col("length")).otherwise(
            (i == 0).cast("double")
        ),
    )
    centroids = centroids.withColumn(
        "length", F.sqrt(_dot("centre", "centre"))
    ).withColumn("centre", unit_centroid)
    angle = F.acos(F.greatest(F.least(_dot("unit", "centre"), F.lit(1.0)), F.lit(-1.0)))
    return skew_safe_lookup(normalised, centroids, ["component_id"]).select(
        *dense_nodes.columns, "centre", angle.alias("angle")
    )


def _with_core_flags(dense_nodes: DataFrame, threshold: float) -> DataFrame:
    """Flag nodes within half the threshold angle of their centroid as ``core``. Any two in a cluster are linked."""
    is_core = F.col("angle") < math.acos(threshold) / 2 - _ANGLE_MARGIN
    return _with_centroids(dense_nodes).select(
        *dense_nodes.columns, is_core.alias("core")
    )


def _compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_size: int,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each pair of left and right nodes with matching keys exactly once."""

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_size).alias(axis))

    grid_shapes = count_blocks(left, "row").join(
        count_blocks(right, "column"), list(keys)
    )

    def group_by_tile(df: DataFrame, axis: str, other_axis: str) -> GroupedData:
        bucketed = skew_safe_lookup(df, grid_shapes, keys, "inner").withColumn(
            axis, F.pmod(F.xxhash64("node"), axis)
        )
        tiles = bucketed.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        )
        return group_with_fresh_aliases(tiles, *keys, "row", "column")

    return (
        group_by_tile(left, "row", "column")
        .cogroup(group_by_tile(right, "column", "row"))
        .applyInArrow(compare, schema)
    )


def _cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    if not len(left) or not len(right):
        return np.empty((len(left), len(right)))
    return (
        unit_length(to_matrix(left["vector"]))
        @ unit_length(to_matrix(right["vector"])).T
    )


def _find_merge_candidates(
    nodes: DataFrame, planes: Hyperplanes, threshold: float, tile_size: int
) -> DataFrame:
    """Pair each dense cluster's ``component_id`` with every ``node`` from another component that may link to it.

    A candidate shares an LSH cell with a cluster member, so comparisons are blocked by cell. By the triangle
    inequality, its angle from the centroid is also at most the cluster's radius plus the threshold angle.
    """

    def find_tile_candidates(clusters: pa.Table, candidates: pa.Table) -> pa.Table:
        max_angle = clusters["radius"].to_numpy() + math.acos(threshold) + _ANGLE_MARGIN
        row, column = np.nonzero(
            _cosine_similarities(clusters, candidates)
            >= np.where(max_angle < np.pi, np.cos(max_angle), -np.inf)[:, None]
        )
        cluster_ids = clusters["node"].to_numpy()[row]
        component_ids = candidates["component_id"].to_numpy()[column]
        # Each pair of dense clusters only needs to be compared once.
        mask = np.where(
            candidates["crowded"].to_numpy()[column],
            cluster_ids < component_ids,
            cluster_ids != component_ids,
        )
        return pa.table(
            {
                "component_id": cluster_ids[mask],
                "node": candidates["node"].to_numpy()[column[mask]],
            }
        )

    def assign_cells(df: DataFrame, id_column: str) -> DataFrame:
        cells = df.select(
            F.col(id_column).alias("node"), F.posexplode(planes.cells("vector"))
        )
        return cells.select("node", F.xxhash64("pos", "col").alias("cell"))

    by_cluster = _with_centroids(nodes.filter("crowded")).groupBy(
        F.col("component_id").alias("node")
    )
    centroids = by_cluster.agg(
        F.first("centre").alias("vector"), F.max("angle").alias("radius")
    )
    dense_cells = materialise(
        assign_cells(nodes.filter("crowded"), "component_id").distinct(),
        "crowded-cells",
    )
    candidate_cells = skew_safe_lookup(
        assign_cells(nodes, "node"), dense_cells.select("cell"), ["cell"], "left_semi"
    )
    # Hash cells into pools, each with roughly enough dense clusters to fill one side of a tile.
    pool = F.pmod("cell", dense_cells.count() // tile_size + 1).alias("pool")
    clusters, candidates = (
        materialise(
            skew_safe_lookup(cells.select(pool, "node").distinct(), lookup, ["node"]),
            "pooled",
        )
        for cells, lookup in ((dense_cells, centroids), (candidate_cells, nodes))
    )
    return _compare_in_tiles(
        clusters,
        candidates,
        ["pool"],
        tile_size,
        find_tile_candidates,
        "component_id bigint, node bigint",
    ).distinct()


def _merge_dense_components(
    nodes: DataFrame, planes: Hyperplanes, threshold: float, tile_size: int
) -> DataFrame:
    """Merge components connected by a link to a dense node, even if the link is in no neighbour list."""

    def find_merge_edges(cluster: pa.Table, candidates: pa.Table) -> pa.Table:
        matched_ids = np.unique(
            candidates["home"].to_numpy()[
                (_cosine_similarities(cluster, candidates) >= threshold).any(axis=0)
            ]
        )
        cluster_ids = np.repeat(
            candidates["component_id"].to_numpy()[:1], len(matched_ids)
        )
        return pa.table({"node": matched_ids, "other": cluster_ids})

    points = nodes.select("node", "vector", "component_id", "crowded")
    with scratch_tables(nodes.sparkSession) as retain:
        candidate_pairs = retain(
            materialise(
                _find_merge_candidates(points, planes, threshold, tile_size),
                "within-reach",
            )
        )
    if candidate_pairs.isEmpty():
        return nodes
    candidates = skew_safe_lookup(
        candidate_pairs,
        points.selectExpr("node", "vector", "component_id AS home"),
        ["node"],
        "inner",
    )
    dense_nodes = points.filter("crowded")
    edges = _compare_in_tiles(
        dense_nodes,
        candidates,
        ["component_id"],
        tile_size,
        find_merge_edges,
        "node bigint, other bigint",
    )
    component_mapping = connected_components(
        edges.distinct().select("node", F.array("other").alias("neighbours"))
    )
    relabelled = skew_safe_lookup(
        nodes, component_mapping.toDF("component_id", "merged"), ["component_id"]
    )
    relabelled = relabelled.withColumn(
        "component_id", F.coalesce("merged", "component_id")
    )
    return materialise(relabelled.select(*nodes.columns), "joined-nodes")


def _count_tiled_links(
    dense_nodes: DataFrame, non_core_nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count the links between dense nodes and non-core nodes within each component, tile by tile."""

    def count_tile_links(left: pa.Table, right: pa.Table) -> pa.Table:
        nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
        if not len(left) or not len(right):
            return pa.table({"node": nodes[:0], "linked": nodes[:0]})
        is_linked = _cosine_similarities(left, right) >= threshold
        is_linked &= nodes[: len(left), None] != nodes[len(left) :]
        # Pairs of dense non-core nodes are compared twice, so each node counts the link only when it is on the left.
        compared_once = left["core"].to_numpy()[:, None] | ~right["crowded"].to_numpy()
        counts = [
            is_linked @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ (is_linked & compared_once),
        ]
        return pa.table({"node": nodes, "linked": np.concatenate(counts)})

    return _compare_in_tiles(
        dense_nodes,
        non_core_nodes,
        ["component_id"],
        tile_size,
        count_tile_links,
        "node bigint, linked bigint",
    )


def _count_dense_links(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return ``node`` and ``linked`` copy counts for links with a dense endpoint. Tight clusters take linear time."""
    dense_nodes = materialise(
        _with_core_flags(nodes.filter("crowded").drop("neighbours"), threshold),
        "crowds",
    )
    core_nodes = dense_nodes.filter("core")
    core_sizes = core_nodes.groupBy("component_id").agg(F.sum("copies").alias("size"))
    core_links = skew_safe_lookup(core_nodes, core_sizes, ["component_id"]).selectExpr(
        "node", "size - copies AS linked"
    )
    sparse_nodes = nodes.filter(~F.col("crowded")).drop("neighbours")
    non_core_nodes = (
        dense_nodes.filter(~F.col("core")).drop("core").unionByName(sparse_nodes)
    )
    return core_links.unionByName(
        _count_tiled_links(dense_nodes, non_core_nodes, threshold, tile_size)
    )


def _with_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    totals = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    return materialise(
        nodes.join(totals, "node", "left").fillna({"linked": 0}), "link-counts"
    )


def _link_points_approx(
    points: DataFrame,
    adjacency_lists: DataFrame,
    planes: Hyperplanes,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Add each point's ``component_id`` and ``linked``, the total copy count of the other points it links to."""
    nodes = materialise(
        with_components(points.join(adjacency_lists, "node"), adjacency_lists),
        "linked-nodes",
    )
    links = [_count_sparse_links(nodes)]
    if not nodes.filter("crowded").isEmpty():
        nodes = _merge_dense_components(nodes, planes, threshold, tile_size)
        links.append(_count_dense_links(nodes, threshold, tile_size))
    return _with_link_counts(nodes.drop("neighbours"), append(links))


def _link_points_exact(
    points: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Add ``component_id`` and ``linked`` by comparing all pairs. Tiles emit only counts and a forest, never the pairs."""

    def link_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left_ids = left["node"].to_numpy()
        right_ids = right["node"].to_numpy()
        is_linked = (_cosine_similarities(left, right) >= threshold) & (
            left_ids[:, None] != right_ids
        )
        counts, (row, column) = is_linked @ right["copies"].to_numpy(), np.nonzero(
            is_linked
        )
        leaves, roots = build_star_forest(left_ids[row], right_ids[column])
        count_columns = left_ids[counts > 0], left_ids[counts > 0], counts[counts > 0]
        columns = map(np.append, count_columns, (leaves, roots, np.zeros_like(leaves)))
        return pa.table([*columns], ["node", "other", "linked"])

    pooled = points.withColumn("pool", F.lit(0))
    links = _compare_in_tiles(
        pooled,
        pooled,
        ["pool"],
        tile_size,
        link_tile,
        "node bigint, other bigint, linked bigint",
    )
    links = materialise(links, "tile-links")
    return _with_link_counts(
        with_components(
            points, links.select("node", F.array("other").alias("neighbours"))
        ),
        links,
    )


@dataclass(frozen=True)
class _SyntheticProbes:
    """Synthetic ``points`` with ids starting at ``first``, each just within the threshold of its source node in ``hosts``."""

    points: DataFrame
    first: int
    hosts: list[int]

    @classmethod
    def plant(
        cls, points: DataFrame, unlinked: pa.Table, threshold: float
    ) -> _SyntheticProbes:
        """Generate a synthetic near-duplicate of each ``unlinked`` point, with ids that don't collide with real ones."""
        rng = np.random.default_rng(0)
        points = points.select("node", "vector")
        first_id = int(rng.integers(2**62))
        while not points.filter(
            F.col("node").between(first_id, first_id + LINKED_PROBES)
        ).isEmpty():
            first_id = int(rng.integers(2**62))
        source_ids = []
        vectors = []
        angle = math.acos(threshold) - _ANGLE_MARGIN
        if (
            angle > 0
            and len(unlinked)
            and (unit_vectors := unit_length(to_matrix(unlinked["vector"]))).shape[1]
            > 1
        ):
            noise = rng.standard_normal(unit_vectors.shape)
            noise = unit_length(
                noise - np.vecdot(noise, unit_vectors)[:, None] * unit_vectors
            )
            source_ids = unlinked["node"].to_pylist()
            vectors = (
                math.cos(angle) * unit_vectors + math.sin(angle) * noise
            ).tolist()
        return cls(
            create_small_df(
                points.sparkSession, enumerate(vectors, first_id), points.schema
            ).coalesce(1),
            first_id,
            source_ids,
        )

    def is_real(self, node: Column) -> Column:
        return ~node.between(self.first, self.first + LINKED_PROBES)

    def found(self, adjacency_lists: DataFrame) -> list[float]:
        """Return 1 for each synthetic probe that is linked to its source node or is dense, and 0 for the rest."""
        rows = (
            adjacency_lists.filter(~self.is_real(F.col("node"))).collect()
            if self.hosts
            else []
        )
        return [
            float(row.crowded or self.hosts[row.node - self.first] in row.neighbours)
            for row in rows
        ]

    def removed_from(self, adjacency_lists: DataFrame) -> DataFrame:
        real_neighbours = F.filter("neighbours", lambda node: self.is_real(node))
        return adjacency_lists.filter(self.is_real(F.col("node"))).withColumn(
            "neighbours", real_neighbours
        )


def _count_exact_links(
    points: DataFrame, sample: pa.Table, threshold: float
) -> np.ndarray:
    """Return the total copy count of the other points that each sampled probe links to, computed by brute force."""
    exact_counts = np.zeros(len(sample), np.int64)
    if not len(sample):
        return exact_counts
    probe_data = sample["node"].to_numpy(), unit_length(to_matrix(sample["vector"]))
    broadcast_probes = points.sparkSession.sparkContext.broadcast(probe_data)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_ids, probe_vectors = broadcast_probes.value
        counts = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                max(_AUDIT_BATCH_CELLS // len(probe_ids), 1)
            ):
                is_similar = (
                    probe_vectors @ unit_length(to_matrix(chunk["vector"])).T
                    >= threshold
                )
                counts += (
                    is_similar & (probe_ids[:, None] != chunk["node"].to_numpy())
                ) @ chunk["copies"].to_numpy()
        yield pa.record_batch(
            {"probe": np.flatnonzero(counts), "links": counts[counts > 0]}
        )

    partial_counts = points.mapInArrow(count_links, "probe bigint, links bigint")
    for probe_idx, link_count in partial_counts.groupBy("probe").sum("links").collect():
        exact_counts[probe_idx] = link_count
    broadcast_probes.destroy()
    return exact_counts


def _run_audited_descents(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    probes: int,
    tile_size: int,
    options: dict,
) -> Iterator[tuple[DataFrame, float]]:
    """Yield the linked points and audited recall after each NN-descent run, doubling the LSH tables each time."""
    n_nodes = points.count()
    n_tables = int(
        np.clip(
            centred_tables_needed(
                points, n_nodes, dimensions, threshold, SEED_MISS_PROBABILITY
            ),
            *INITIAL_TABLE_BOUNDS,
        )
    )
    config = NNDescentConfig(
        COSINE,
        radius=1 - threshold,
        **{"neighbours": 16, "max_steps": 3, "tables": n_tables, **options},
    )
    # With hyperplanes through the origin, a linked pair's collision probability is independent of the other points.
    planes = Hyperplanes(
        COSINE,
        np.zeros(dimensions),
        tables_needed(n_nodes, threshold, DENSE_MISS_PROBABILITY),
        cell_bits(n_nodes),
        1,
    )
    sample = draw_probes(points, "node", probes, dimensions)
    exact_counts = _count_exact_links(points, sample, threshold)
    synthetic = _SyntheticProbes.plant(
        points,
        sample.filter(exact_counts == 0)[
            : max(LINKED_PROBES - np.count_nonzero(exact_counts), 0)
        ],
        threshold,
    )
    graph = init_graph(points.select("node", "vector").union(synthetic.points))
    for attempt in count():
        attempt_config = replace(config, tables=config.tables * 2**attempt)
        graph = descend(graph, n_nodes, dimensions, attempt_config, 1000 * attempt)
        is_dense_expr = f"links >= {config.max_neighbours} AS crowded"
        adjacency_lists = graph.selectExpr(
            "node", "slice(neighbours, 1, int(links)) AS neighbours", is_dense_expr
        )
        linked_points = _link_points_approx(
            points,
            synthetic.removed_from(adjacency_lists),
            planes,
            threshold,
            tile_size,
        )
        approx_counts = draw_probes(
            linked_points.select("node", "linked"), "node", probes, dimensions
        )["linked"].to_numpy()
        recalls = [
            *np.minimum(
                approx_counts[exact_counts > 0] / exact_counts[exact_counts > 0], 1
            ),
            *synthetic.found(adjacency_lists),
        ]
        yield linked_points, float(np.mean(recalls or [1]))
        release_materialised(linked_points)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    min_recall: float = 0.98,
    probes: int = 2048,
    attempts: int = 6,
    tile_size: int = TILE_SIZE,
    exact: bool = False,
    **options,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, with possible misses but no false positives.

    Each output row has ``vec_id``; ``n_links``, the number of other vectors directly linked to it; ``component_id``, the
    smallest id in its connected component; ``kept``, whether that id is its own; and ``audited_recall``, measured on
    ``probes`` sampled vectors plus synthetic probes. Raises ``RecallError`` if ``min_recall`` is not reached within
    ``attempts`` NN-descent runs. ``options`` override ``NNDescentConfig`` settings. If ``exact`` is set, all pairs
    are compared instead, which gives full recall in quadratic time.

    Rows rejected by ``filter_valid_vectors`` have no links and are kept. Rows with the same id are treated as one
    vector and get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or attempts < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and there must be an attempt."
        )
    valid_vectors, dimensions = filter_valid_vectors(embeddings, "vec_id")
    with scratch_tables(embeddings.sparkSession) as retain:
        vectors = materialise(deduplicate_by_id(valid_vectors, "vec_id"), "vectors")
        points = materialise(deduplicate_vectors(vectors), "points")
        if exact:
            linked_points, recall = (
                _link_points_exact(points, threshold, tile_size),
                1.0,
            )
        else:
            descents = _run_audited_descents(
                points, dimensions, threshold, probes, tile_size, options
            )
            for linked_points, recall in islice(descents, attempts):
                if recall >= min_recall:
                    break
            else:
                raise RecallError(
                    f"Only a recall of {recall:.3f}. Allow more attempts, or use exact=True."
                )
        members = skew_safe_lookup(vectors, linked_points, ["vector"])
        members = members.selectExpr(
            "vec_id", "linked + copies - 1 AS n_links", "component_id"
        )
        members = retain(materialise(members, "embedding-groups"))
    component_id = F.coalesce("component_id", "vec_id")
    return skew_safe_lookup(
        embeddings.select(F.col("vec_id").cast("long")), members, ["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )
