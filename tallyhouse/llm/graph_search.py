"""Approximate nearest neighbour search using beam search over an NN-descent graph.

The index is partitioned into blocks, and queries are routed to them. All queries advance together, one hop per
Spark job. A query starts at its own node or, if it is not indexed, at nodes in the same hyperplane cells. Its
*beam* holds the nearest nodes seen so far. Each hop computes distances to the neighbours of newly added beam nodes,
and the search stops when no new node reaches the front of the beam. Each block returns its top candidates and
lists the *overflow* candidates, which the query revisits if they could still enter its beam.
A brute-force audit then measures recall. While recall is too low, the beam width doubles and the search resumes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    list_lengths,
    list_values,
    lengths_to_offsets,
)
from tallyhouse.llm.hyperplanes import Hyperplanes
from tallyhouse.llm.neighbour_graph import (
    NNDescentConfig,
    block_count,
    descend,
    group_with_fresh_aliases,
    sample_neighbourhoods,
    hash_ids,
    init_graph,
)
from tallyhouse.llm.vectors import (
    EUCLIDEAN,
    RecallError,
    deduplicate_vectors,
    draw_probes,
    to_matrix,
    deduplicate_by_id,
    filter_valid_vectors,
)
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import (
    cached,
    materialise,
    release_materialised,
    scratch_tables,
    get_target_parallelism,
)

# A block visited by more queries than this in one hop is replicated, and the queries are split across the replicas.
VISITS_PER_TASK = 50_000

# Number of LSH tables used to find entry points for unindexed queries. Each gives one node from the query's cell.
ENTRY_TABLES = 32

_RESPONSE_SCHEMA = (
    "query_id bigint, node bigint, distance double, neighbours array<bigint>"
)
_AUDIT_BATCH_SIZE = 4096


def _search_block(visits: pa.Table, block: pa.Table, beam: int, share: int) -> pa.Table:
    """For each visit, return up to ``beam`` of the nearest requested nodes within its distance bound.

    The top ``share`` nodes get one row each, with their neighbours. The overflow is listed in a single row with a
    null ``node`` and the smallest overflow distance. An empty node list requests random entry points, seeded by the
    query id, and a null list requests every node in the block.
    """
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    query_ids = visits["query_id"].to_numpy()
    results = [(query_ids[:0], query_ids[:0], np.empty(0))]
    overflow_rows = []
    if len(block) and len(visits):
        vectors = to_matrix(block["vector"])
        requested_rows = nodes.searchsorted(list_values(visits["nodes"]))
        visit_rows = np.split(
            requested_rows, lengths_to_offsets(list_lengths(visits["nodes"]))[1:-1]
        )
        all_rows = np.arange(len(nodes))
        visit_rows = [
            all_rows if is_null else rows
            for rows, is_null in zip(visit_rows, visits["nodes"].is_null().to_numpy())
        ]
        for query_id, point, bound, rows in zip(
            query_ids,
            to_matrix(visits["vector"]),
            visits["bound"].to_numpy(),
            visit_rows,
        ):
            if not len(rows):
                rows = np.random.default_rng(abs(int(query_id))).choice(
                    len(nodes), min(share, len(nodes)), replace=False
                )
            diffs = vectors[rows] - point
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            nearest = np.lexsort((rows, distances))[:beam]
            nearest, overflow = np.split(nearest[distances[nearest] <= bound], [share])
            results.append(
                (np.full(len(nearest), query_id), rows[nearest], distances[nearest])
            )
            if len(overflow):
                overflow_rows.append(
                    {
                        "query_id": query_id,
                        "distance": distances[overflow[0]],
                        "neighbours": nodes[rows[overflow]],
                    }
                )
    query_id, rows, distance = map(np.concatenate, zip(*results))
    neighbours = block["neighbours"].take(rows)
    responses = pa.table(
        {
            "query_id": query_id,
            "node": nodes[rows],
            "distance": distance,
            "neighbours": neighbours,
        }
    )
    return pa.concat_tables(
        [responses, pa.Table.from_pylist(overflow_rows, responses.schema)]
    )


def _advance_beam(
    state: pa.Table, responses: pa.Table, beam: int, front: int, blocks: int
) -> pa.Table:
    """Merge block responses into one query's beam and plan the visits for its next hop."""
    overflow = responses.filter(responses["node"].is_null())
    responses = responses.filter(responses["node"].is_valid())
    beam_nodes = list_values(state["beam"])
    responses = responses.filter(~np.isin(responses["node"].to_numpy(), beam_nodes))
    responses = responses.take(
        np.unique(responses["node"].to_numpy(), return_index=True)[1]
    )
    nodes = np.concatenate([beam_nodes, responses["node"].to_numpy()])
    distances = np.concatenate(
        [list_values(state["distances"]), responses["distance"].to_numpy()]
    )
    best = np.lexsort((nodes, distances))[:beam]
    is_new = best >= len(beam_nodes)
    rows_to_expand = best[is_new & is_new[:front].any()] - len(beam_nodes)
    overflow = overflow.filter(
        overflow["distance"].to_numpy()
        <= (distances[best[-1]] if len(best) == beam else np.inf)
    )
    candidates = np.append(
        list_values(responses["neighbours"].take(rows_to_expand)),
        list_values(overflow["neighbours"]),
    )
    candidates = np.setdiff1d(candidates, nodes)
    block_ids = hash_ids(candidates) % blocks
    target_blocks, counts = np.unique(block_ids, return_counts=True)
    visits = pa.StructArray.from_arrays(
        [target_blocks, to_list_array(candidates[block_ids.argsort()], counts)],
        ["block", "nodes"],
    )
    return pa.table(
        {
            "query_id": state["query_id"],
            "vector": state["vector"],
            "beam": to_list_array(nodes[best], [len(best)]),
            "distances": to_list_array(distances[best], [len(best)]),
            "visits": to_list_array(visits, [len(visits)]),
        }
    )


def _block_ids(nodes: Column, blocks: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def hash_to_blocks(node_lists: pa.Array) -> pa.Array:
        return to_list_array(
            hash_ids(list_values(node_lists)) % blocks, list_lengths(node_lists)
        )

    return hash_to_blocks(nodes)


def _top_k_per_group(rows: DataFrame, k: int, by: str, *order_by: str) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Each task applies the limit before the shuffle."""
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def _select_visited_nodes(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter to the nodes requested by the visits. Joining on block avoids shuffling the index."""
    visits_by_block = visits.select(
        "block", F.explode_outer("nodes").alias("named")
    ).groupBy("block")
    requested = visits_by_block.agg(
        F.collect_set("named").alias("wanted"),
        F.max(F.isnull("named")).alias("is_entered"),
    )
    return (
        nodes.join(requested, "block")
        .filter("is_entered OR array_contains(wanted, node)")
        .select(*nodes.columns)
    )


def _search_blocks(
    visits: DataFrame, nodes: DataFrame, num_queries: int, beam: int, share: int
) -> DataFrame:
    """Run the visits against their blocks, salting hot blocks when there are many queries."""

    def search_group(block_visits: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(block_visits, block, beam, share)

    keys = ["block"]
    if num_queries > VISITS_PER_TASK:
        replica_counts = visits.groupBy("block").agg(
            F.ceil(F.count("*") / VISITS_PER_TASK).alias("replicas")
        )
        visits = skew_safe_lookup(visits, replica_counts, keys).withColumn(
            "replica", F.pmod(F.xxhash64("query_id"), "replicas")
        )
        nodes = skew_safe_lookup(nodes, replica_counts, keys).withColumn(
            "replica", F.expr("explode(sequence(0, replicas - 1))")
        )
        keys = ["block", "replica"]
    return (
        group_with_fresh_aliases(visits, *keys)
        .cogroup(group_with_fresh_aliases(nodes, *keys))
        .applyInArrow(search_group, _RESPONSE_SCHEMA)
    )


@dataclass(frozen=True)
class GraphIndex:
    """``nodes`` holds each distinct vector with its block and neighbours; ``members`` maps ``vec_id`` to node."""

    nodes: DataFrame
    members: DataFrame
    blocks: int
    dimensions: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_own_id: bool = False,
        beam: int = 256,
        max_beam: int = 8192,
        min_recall: float = 0.93,
        probes: int = 256,
        exact: bool = False,
    ) -> DataFrame:
        """Find the ``k`` nearest rows for each ``query_id`` and ``embedding``, or all rows if there are fewer.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
        precision; ties go to the smaller id. ``audited_recall`` is measured on a sample of ``probes`` queries,
        and ``RecallError`` is raised if it is still below ``min_recall`` at ``max_beam``. With ``exact``, a
        brute-force scan of every block is used instead, giving full recall.

        ``exclude_own_id`` excludes the row with the query's own id. Queries are deduplicated by id, and those
        rejected by ``filter_valid_vectors`` return no rows. An empty index gives an empty result.
        """
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        fetch_k = k + exclude_own_id
        queries = deduplicate_by_id(
            filter_valid_vectors(queries, "query_id", self.dimensions)[0], "query_id"
        )
        if exact:
            nearest = self._scanned(queries, fetch_k)
            recall = 1.0
        else:
            nearest, recall = self._walked(
                queries, k, fetch_k, max(beam, fetch_k), max_beam, min_recall, probes
            )
        top_members = _top_k_per_group(self.members, fetch_k, "node", "vec_id").drop(
            "rank"
        )
        matches = skew_safe_lookup(
            nearest.toDF("query_id", "node", "score"), top_members, ["node"], "inner"
        )
        matches = matches.filter("vec_id != query_id") if exclude_own_id else matches
        ranked = _top_k_per_group(matches, k, "query_id", "score", "vec_id")
        return ranked.select(
            "query_id", "rank", "vec_id", "score", F.lit(recall).alias("audited_recall")
        )

    def _scanned(self, queries: DataFrame, fetch_k: int) -> DataFrame:
        """Return each query's exact nearest nodes and distances using a full scan of every block."""
        visits = queries.selectExpr(
            "*",
            "double('infinity') AS bound",
            f"explode(sequence(0L, {self.blocks - 1})) AS block",
            "cast(null AS array<bigint>) AS nodes",
        )
        responses = _search_blocks(
            visits, self.nodes, queries.count(), fetch_k, fetch_k
        ).drop("neighbours")
        return _top_k_per_group(
            responses, fetch_k, "query_id", "distance", "node"
        ).drop("rank")

    def _walked(
        self,
        queries: DataFrame,
        k: int,
        fetch_k: int,
        beam: int,
        max_beam: int,
        min_recall: float,
        probes: int,
    ) -> tuple[DataFrame, float]:
        """Return each query's nearest nodes and distances using beam search, along with the audited recall."""
        partitioned = self.nodes.repartition(
            get_target_parallelism(queries.sparkSession), "block"
        )
        with scratch_tables(queries.sparkSession) as retain, cached(
            partitioned.sortWithinPartitions("block")
        ) as nodes:
            cached_index, states = replace(self, nodes=nodes), self._starts(queries)
            ground_truth = self._true_nearest(
                draw_probes(states, "query_id", probes, self.dimensions), fetch_k
            )
            while True:
                states = cached_index._walk(states, beam, front=max(beam // 8, fetch_k))
                probe_states = states.filter(F.col("query_id").isin(list(ground_truth)))
                retrieved = probe_states.select(
                    "query_id", F.slice("beam", 1, fetch_k)
                ).collect()
                num_missed = sum(
                    len(ground_truth[query_id] - set(nearest))
                    for query_id, nearest in retrieved
                )
                if (
                    recall := max(1 - num_missed / max(k * len(ground_truth), 1), 0.0)
                ) >= min_recall:
                    nearest = F.slice(F.arrays_zip("beam", "distances"), 1, fetch_k)
                    return retain(states).select("query_id", F.inline(nearest)), recall
                if beam >= max_beam:
                    raise RecallError(
                        f"Only a recall of {recall:.3f}. Allow a wider beam, or use exact=True."
                    )
                beam *= 2

    def _starts(self, queries: DataFrame) -> DataFrame:
        """Materialise the queries with their entry points as the initial ``beam``.

        A tight cluster has no outgoing edges, so the search must start in the right cluster.
        """
        states = skew_safe_lookup(
            queries, self.nodes.select("vector", "node"), ["vector"]
        )
        states = states.select(
            "query_id", "vector", F.array_compact(F.array("node")).alias("beam")
        )
        states = materialise(states, "walks")
        unindexed_queries = states.filter(F.size("beam") == 0)
        if unindexed_queries.isEmpty():
            return states
        planes = Hyperplanes.through(
            self.nodes, self.nodes.count(), self.dimensions, EUCLIDEAN, ENTRY_TABLES
        )
        cell_keys = ["table", "cell"]
        cells = F.posexplode(planes.cells("vector")).alias(*cell_keys)
        cell_entry_points = (
            self.nodes.select("node", cells)
            .groupBy(*cell_keys)
            .agg(F.min("node").alias("door"))
        )
        entry_points = skew_safe_lookup(
            unindexed_queries.select("query_id", cells),
            cell_entry_points,
            cell_keys,
            "inner",
        )
        entry_points = entry_points.groupBy("query_id").agg(
            F.sort_array(F.collect_set("door")).alias("doors")
        )
        seeded_states = states.join(entry_points, "query_id", "left").withColumn(
            "beam", F.coalesce("doors", "beam")
        )
        return materialise(seeded_states.drop("doors"), "walks")

    def _walk(self, initial_states: DataFrame, beam: int, front: int) -> DataFrame:
        """Run beam search from each query's ``beam`` and random entry points until no visits are pending."""
        beam_visits = F.zip_with(
            "homes", "beam", lambda block, node: F.struct(block, F.array(node))
        )
        random_visit = F.struct(
            F.pmod(F.xxhash64("query_id", F.lit(beam)), self.blocks), F.array()
        )
        visits = [
            part.cast("array<struct<block: bigint, nodes: array<bigint>>>")
            for part in (beam_visits, F.array(random_visit))
        ]
        states = initial_states.withColumn(
            "homes", _block_ids(F.col("beam"), self.blocks)
        ).select(
            "query_id",
            "vector",
            F.array().cast("array<bigint>").alias("beam"),
            F.array().cast("array<double>").alias("distances"),
            F.concat(*visits).alias("visits"),
        )
        states = materialise(states, "walks")
        previous_states = initial_states
        while True:
            release_materialised(previous_states)
            active_states = states.filter(F.size("visits") > 0)
            candidates_per_query = F.size(F.flatten(F.col("visits")["nodes"]))
            num_active, num_candidates = active_states.agg(
                F.count("*"), F.sum(candidates_per_query)
            ).first()
            if not num_active:
                return states
            updated = self._hop(active_states, num_active, num_candidates, beam, front)
            states, previous_states = (
                materialise(
                    updated.unionByName(states.filter(F.size("visits") == 0)), "walks"
                ),
                states,
            )

    def _hop(
        self,
        states: DataFrame,
        num_queries: int,
        num_candidates: int,
        beam: int,
        front: int,
    ) -> DataFrame:
        blocks = self.blocks

        def advance(state: pa.Table, responses: pa.Table) -> pa.Table:
            return _advance_beam(state, responses, beam, front, blocks)

        bound = F.coalesce(F.get("distances", beam - 1), F.lit(float("inf")))
        visits = states.select(
            "query_id", "vector", bound.alias("bound"), F.inline("visits")
        )
        # Filtering to the visited nodes is only worthwhile if they would fill fewer blocks than the full index.
        nodes = (
            _select_visited_nodes(self.nodes, visits)
            if block_count(num_candidates, self.dimensions) < blocks
            else self.nodes
        )
        # Nodes are hash-partitioned into blocks, so a block rarely holds much more than an even share of a beam.
        responses = _search_blocks(
            visits, nodes, num_queries, beam, share=min(beam, 2 * beam // blocks + 16)
        )
        return (
            states.groupBy("query_id")
            .cogroup(responses.groupBy("query_id"))
            .applyInArrow(advance, states.schema)
        )

    def _true_nearest(self, probes: pa.Table, k: int) -> dict[int, set[int]]:
        """Return the exact ``k`` nearest nodes for each probe using a batched brute-force scan."""
        if not len(probes):
            return {}
        sample = probes["query_id"].to_numpy(), to_matrix(probes["vector"])
        broadcast_sample = self.nodes.sparkSession.sparkContext.broadcast(sample)

        def find_nearest_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, points = broadcast_sample.value
            for input_batch in batches:
                for batch in (
                    pa.table(input_batch).sort_by("node").to_batches(_AUDIT_BATCH_SIZE)
                ):
                    vectors = to_matrix(batch["vector"])
                    rows = EUCLIDEAN.between(points, vectors).argsort(
                        axis=1, kind="stable"
                    )[:, : 2 * k]
                    diffs = vectors[rows] - points[:, None]
                    distances = np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs))
                    columns = [
                        np.repeat(query_ids, rows.shape[1]),
                        batch["node"].take(rows.ravel()),
                        distances.ravel(),
                    ]
                    yield pa.record_batch(columns, ["query_id", "node", "distance"])

        schema = "query_id bigint, node bigint, distance double"
        candidates = self.nodes.select("node", "vector").mapInArrow(
            find_nearest_per_batch, schema
        )
        nearest = (
            _top_k_per_group(candidates, k, "query_id", "distance", "node")
            .groupBy("query_id")
            .agg(F.collect_list("node"))
        )
        return {query_id: set(nodes) for query_id, nodes in nearest.collect()}


def build_index(embeddings: DataFrame, **options) -> GraphIndex:
    """Index every ``vec_id`` and ``embedding`` that ``filter_valid_vectors`` accepts; other columns are ignored.

    Rows are deduplicated by id, and identical vectors share a node. Each node links to its nearest neighbours
    and up to the same number of reverse neighbours. ``options`` override the ``NNDescentConfig`` defaults.
    """
    config = NNDescentConfig(EUCLIDEAN, **options)
    valid_vectors, dimensions = filter_valid_vectors(embeddings, "vec_id")
    with scratch_tables(embeddings.sparkSession) as retain:
        vectors = retain(
            materialise(deduplicate_by_id(valid_vectors, "vec_id"), "vectors")
        )
        points = materialise(deduplicate_vectors(vectors), "points")
        num_nodes = points.count()
        graph = descend(init_graph(points), num_nodes, dimensions, config)
        blocks = block_count(num_nodes, dimensions)
        adjacency = (
            sample_neighbourhoods(graph, config.neighbours, seed=0)
            .filter("node != pivot")
            .groupBy("pivot")
            .agg(F.sort_array(F.collect_set("node")))
            .toDF("node", "neighbours")
        )
        nodes = points.join(adjacency, "node", "left").withColumn(
            "block", _block_ids(F.array("node"), blocks)[0]
        )
        nodes = retain(materialise(nodes.drop("copies"), "graph-index"))
    members = skew_safe_lookup(
        vectors, nodes.select("vector", "node"), ["vector"], "inner"
    ).drop("vector")
    return GraphIndex(nodes, members, blocks, dimensions)
