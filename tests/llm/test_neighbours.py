"""Test NN-descent, embedding deduplication and graph search against brute-force references."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import embedding_dedup, graph_search, neighbour_graph, queries
from tallyhouse.llm.embedding_dedup import embedding_groups
from tallyhouse.llm.hyperplanes import Hyperplanes, cell_bits, tables_needed
from tallyhouse.llm.neighbour_graph import NNDescentConfig, descend, init_graph
from tallyhouse.llm.vectors import COSINE, EUCLIDEAN, RecallError
from tallyhouse.runtime import create_small_df
from tests.llm.support import (
    get_executed_plan,
    reference_components,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    collect_records,
    collect_sorted_rows,
    read_table_rows,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [math.nan] * 16,
    [math.inf] + [1.0] * 15,
    [1.0, 2.0],
]


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def build_knn_graph(spark, points, config):
    vectors_df = create_small_df(
        spark, enumerate(points.tolist()), "node bigint, vector array<double>"
    )
    return collect_records(descend(init_graph(vectors_df), *points.shape, config))


def pairwise_cosine_similarities(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 2 * np.eye(len(points))


def brute_force_groups(points):
    adjacency = pairwise_cosine_similarities(points) >= 0.95
    components = reference_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in components.items()
    ]


def brute_force_knn(points, query_id, k=10):
    distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
    neighbours = [
        vec_id
        for vec_id in distances.argsort(kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, float(distances[vec_id]))
        for rank, vec_id in enumerate(neighbours[:k], start=1)
    ]


def test_euclidean_distance_is_stable_with_large_offset_and_outlier():
    points = np.array([[1e30, 0.0], [1e9, 0.0], [1e9 + 3, 4.0]])
    assert (
        EUCLIDEAN.between(points, points)[1, 2]
        == EUCLIDEAN.between(points[None], points[None])[0, 2, 1]
        == 5
    )


def test_nn_descent_converges_from_random_graph_with_decreasing_message_count(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(1_500, 6))
    message_counts = []
    original_step = neighbour_graph._step
    monkeypatch.setattr(
        neighbour_graph,
        "_step",
        lambda *args: message_counts.append(args[1].count()) or original_step(*args),
    )
    graph = build_knn_graph(
        spark,
        points,
        NNDescentConfig(EUCLIDEAN, neighbours=10, tables=0, max_steps=9, settled=0.005),
    )
    assert message_counts[-1] < message_counts[1] / 2
    hits = [
        len(
            {row[2] for row in brute_force_knn(points, record["node"])}
            & set(record["neighbours"])
        )
        for record in graph
    ]
    assert np.mean(hits) >= 9.5


@pytest.mark.parametrize("metric", [COSINE, EUCLIDEAN])
def test_hyperplanes_partition_vectors_in_narrow_cone(spark, metric):
    points = 50 + np.random.default_rng(6).normal(size=(2_000, 32))
    vectors_df = create_small_df(
        spark, enumerate(points.tolist()), "node bigint, vector array<double>"
    )
    cells = vectors_df.select(
        F.posexplode(
            Hyperplanes.through(vectors_df, *points.shape, metric, tables=4).cells(
                "vector"
            )
        )
    )
    assert (
        cells.count() == 8_000
        and cells.groupBy("pos", "col").count().agg(F.max("count")).first()[0] < 160
    )


@pytest.mark.parametrize("nodes", [10**4, 10**9])
def test_lsh_recall_at_threshold_holds_across_corpus_sizes(spark, nodes):
    axes = np.linalg.qr(np.random.default_rng(7).normal(size=(1_000, 64, 2))).Q
    pairs = zip(axes[..., 0].tolist(), (axes @ [0.95, math.sqrt(1 - 0.95**2)]).tolist())
    planes = Hyperplanes(
        COSINE, np.zeros(64), tables_needed(nodes, 0.95, 0.01), cell_bits(nodes), seed=0
    )
    pairs_df = create_small_df(spark, pairs, "one array<double>, other array<double>")
    same_cell = F.zip_with(planes.cells("one"), planes.cells("other"), F.equal_null)
    assert pairs_df.filter(F.array_contains(same_cell, True)).count() > 975


def test_saturated_neighbour_lists_are_expanded(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([1 + rng.normal(size=(30, 16)) / 50, rng.normal(size=(200, 16))])
    graph = build_knn_graph(
        spark, points, NNDescentConfig(COSINE, neighbours=8, radius=0.05, max_steps=2)
    )
    sizes = {(row["node"] < 30, row["links"], len(row["neighbours"])) for row in graph}
    assert sizes == {(True, 29, 32), (False, 0, 8)}


def test_embedding_groups_handles_varied_clusters_and_edge_case_rows(spark):
    rng = np.random.default_rng(2)

    def make_cluster(count, spread):
        return rng.normal(size=16) + spread * rng.normal(size=(count, 16))

    arc = np.pad(
        [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)],
        [(0, 0), (0, 14)],
    )
    clusters = [
        make_cluster(200, 0.0),
        make_cluster(150, 0.02),
        make_cluster(250, rng.uniform(0.02, 0.3, (250, 1))),
    ]
    points = rng.permutation(
        np.vstack(
            [
                *clusters,
                arc,
                make_cluster(400, 9.0),
                *[make_cluster(2, 0.2) for _ in range(40)],
            ]
        )
    )
    rows, expected = list(enumerate(points.tolist())), brute_force_groups(points)
    rows[0] = (0, (points[0] * 1e300).tolist())
    edge_cases = [
        *enumerate(INVALID_EMBEDDINGS, start=-20),
        rows[5],
        (None, rows[5][1]),
    ]
    expected += [
        *[(vec_id, 0, vec_id, True) for vec_id, _ in edge_cases if vec_id != 5],
        expected[5],
    ]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, rows + edge_cases),
        "vector",
        "node",
        "kept",
        "n_links",
    )
    groups = embedding_groups(embeddings, tile_size=60, max_neighbours=32)
    assert_rows(groups, [(*row, 1.0) for row in expected])


def test_single_edge_merges_large_clusters_without_cross_join(spark, monkeypatch):
    plans = []
    original_materialise = embedding_dedup.materialise
    monkeypatch.setattr(
        embedding_dedup,
        "materialise",
        lambda df, name: plans.append(get_executed_plan(df))
        or original_materialise(df, name),
    )
    angles = np.repeat([0.0, 0.1, 0.41, 0.51, 2.0], [1_999, 1, 1, 1_999, 100])
    points = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)]
    )
    points += np.random.default_rng(9).normal(size=points.shape) / 2_000
    adjacency = pairwise_cosine_similarities(points) >= 0.95
    assert adjacency[:2_000, 2_000:].sum() == 1
    groups = embedding_groups(make_embeddings_df(spark, enumerate(points.tolist())))
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [
        (0, 4_000),
        (4_000, 100),
    ]
    assert collect_sorted_rows(groups, "vec_id", "n_links") == list(
        enumerate(adjacency.sum(axis=1).tolist())
    )
    assert not re.search("NestedLoop|Cartesian", "".join(plans))


LOW_RECALL_PARAMS = {"attempts": 1, "tables": 0, "neighbours": 2, "max_steps": 1}


def test_audited_recall_reflects_missed_edges(spark):
    rng = np.random.default_rng(3)
    points = (
        np.repeat(rng.normal(size=(400, 32)), 2, axis=0)
        + rng.normal(size=(800, 32)) / 10
    )
    groups = collect_records(
        embedding_groups(
            make_embeddings_df(spark, enumerate(points.tolist())),
            min_recall=0,
            **LOW_RECALL_PARAMS,
        )
    )
    assert groups[0]["audited_recall"] == pytest.approx(
        np.mean([row["n_links"] for row in groups])
    )
    assert groups[0]["audited_recall"] < 0.98


def test_synthetic_near_duplicates_detect_low_recall_when_probes_have_no_edges(
    spark, monkeypatch
):
    points = np.random.default_rng(10).normal(size=(600, 32))
    probe_counts = []
    original_draw = embedding_dedup.draw_probes
    monkeypatch.setattr(
        embedding_dedup,
        "draw_probes",
        lambda *args: probe_counts.append(args[2]) or original_draw(*args),
    )
    with pytest.raises(RecallError, match="exact=True"):
        embedding_groups(
            make_embeddings_df(spark, enumerate(points.tolist())),
            probes=16,
            **LOW_RECALL_PARAMS,
        )
    assert probe_counts == [16, 16]


def test_lsh_recall_at_threshold_holds_in_narrow_cone(spark, monkeypatch):
    axes = np.linalg.qr(np.random.default_rng(11).normal(size=(2_000, 63, 2))).Q
    off_axis = np.vstack([axes[..., 0], axes @ [0.75, math.sqrt(1 - 0.75**2)]])
    points = np.column_stack(
        [np.full(4_000, math.sqrt(0.8)), math.sqrt(0.2) * off_axis]
    )
    assert np.vecdot(points[:2_000], points[2_000:]) == pytest.approx(0.95)
    recorded_planes = []

    def record_hyperplanes(graph, nodes, dimensions, descent, seed):
        recorded_planes.append(
            Hyperplanes.through(
                graph, nodes, dimensions, descent.metric, descent.tables, seed
            )
        )
        return graph

    monkeypatch.setattr(embedding_dedup, "descend", record_hyperplanes)
    # With NN-descent stubbed out, no edges are found and there is no fallback.
    with pytest.raises(RecallError, match="recall of 0.000"):
        embedding_groups(
            make_embeddings_df(spark, enumerate(points.tolist())), attempts=1
        )
    pairs = zip(points[:2_000].tolist(), points[2_000:].tolist())
    pairs_df = create_small_df(spark, pairs, "one array<double>, other array<double>")
    same_cell = F.zip_with(
        recorded_planes[0].cells("one"), recorded_planes[0].cells("other"), F.equal_null
    )
    assert pairs_df.filter(F.array_contains(same_cell, True)).count() > 1_950


def test_exact_and_approximate_grouping_handle_narrow_cone(spark):
    off_axis = np.random.default_rng(12).normal(size=(3_000, 63))
    points = np.column_stack(
        [
            np.ones(3_000),
            0.31 * off_axis / np.linalg.norm(off_axis, axis=1, keepdims=True),
        ]
    )
    points[-2:] = points[0]
    embeddings = make_embeddings_df(spark, enumerate(points.tolist()))
    expected = brute_force_groups(points)
    assert_rows(
        embedding_groups(embeddings, tile_size=800, exact=True),
        [(*row, 1.0) for row in expected],
    )
    degrees, true_degrees = (
        np.array([row[1] for row in rows])
        for rows in (collect_sorted_rows(embedding_groups(embeddings)), expected)
    )
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.97 * true_degrees.sum() > 1_000


def test_search_handles_ties_duplicates_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "VISITS_PER_TASK", 10)
    lattice = np.random.default_rng(4).integers(1, 3, size=(120, 16)).astype(float)
    points = np.vstack([lattice, np.tile(lattice[0], (60, 1))])
    rows = list(enumerate(points.tolist()))
    embeddings = make_embeddings_df(
        spark,
        [*rows, *enumerate(INVALID_EMBEDDINGS, start=-20), rows[5], (None, rows[5][1])],
    )
    embeddings = with_conflicting_columns(
        embeddings, "vector", "node", "rank", "score", "block"
    )
    queries_df = embeddings.withColumnRenamed("vec_id", "query_id").filter(
        "query_id % 5 = 0"
    )
    index = graph_search.build_index(embeddings)
    for exact in (False, True):
        result = index.search(queries_df, exclude_own_id=True, exact=exact).drop(
            "audited_recall"
        )
        assert_rows(
            result,
            [
                row
                for query_id in range(0, 180, 5)
                for row in brute_force_knn(points, query_id)
            ],
        )


def test_query_revisits_block_after_truncated_response():
    empty_lists = pa.array([[]] * 20, pa.list_(pa.int64()))
    block = pa.table(
        {
            "node": range(20),
            "vector": [[float(node)] for node in range(20)],
            "neighbours": empty_lists,
        }
    )
    state = pa.table(
        {
            "query_id": [0],
            "vector": [[0.0]],
            "beam": empty_lists[:1],
            "distances": empty_lists[:1],
        }
    )
    pending_nodes = [[*range(20)]]
    while pending_nodes:
        visit = pa.table(
            {
                "query_id": [0],
                "vector": [[0.0]],
                "bound": [math.inf],
                "nodes": pending_nodes,
            }
        )
        state = graph_search._advance_beam(
            state,
            graph_search._search_block(visit, block, beam=10, share=3),
            10,
            10,
            blocks=1,
        )
        pending_nodes = [
            next_visit["nodes"] for next_visit in state["visits"][0].as_py()
        ]
    assert state["beam"][0].as_py() == [*range(10)]


def test_beam_widens_until_unseen_queries_reach_target_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4_200, 24))
    query_vectors = rng.normal(size=(40, 24))
    index = graph_search.build_index(
        make_embeddings_df(spark, enumerate(points.tolist())), neighbours=8, max_steps=3
    )
    queries_df = make_embeddings_df(spark, enumerate(query_vectors.tolist())).toDF(
        "query_id", "embedding"
    )
    result = collect_records(index.search(queries_df, beam=24))
    nearest = np.linalg.norm(query_vectors[:, None] - points, axis=2).argsort(axis=1)[
        :, :10
    ]
    recall = np.mean([row["vec_id"] in nearest[row["query_id"]] for row in result])
    assert index.blocks > 1 and len(result) == 400 and recall >= 0.93
    assert result[0]["audited_recall"] == pytest.approx(recall)
    with pytest.raises(RecallError, match="exact=True"):
        index.search(queries_df, k=2, beam=2, max_beam=2)


def test_unseen_queries_find_neighbours_in_disconnected_clusters(spark):
    rng = np.random.default_rng(8)
    centres = 5 + rng.normal(size=(250, 16))
    points = np.repeat(centres, 14, axis=0) + rng.normal(size=(3_500, 16)) / 50
    query_vectors = centres[:50] + rng.normal(size=(50, 16)) / 50
    index = graph_search.build_index(
        make_embeddings_df(spark, enumerate(points.tolist())),
        neighbours=10,
        max_steps=2,
    )
    queries_df = make_embeddings_df(spark, enumerate(query_vectors.tolist())).toDF(
        "query_id", "embedding"
    )
    nearest = np.linalg.norm(query_vectors[:, None] - points, axis=2).argsort(axis=1)[
        :, :10
    ]
    expected = [
        (query_id, position + 1, int(vec_id))
        for (query_id, position), vec_id in np.ndenumerate(nearest)
    ]
    assert (
        collect_sorted_rows(
            index.search(queries_df, beam=16, max_beam=16), "query_id", "rank", "vec_id"
        )
        == expected
    )


def test_empty_index_returns_no_results(spark):
    queries_df = make_embeddings_df(spark, [(1, [1.0])]).toDF("query_id", "embedding")
    assert (
        graph_search.build_index(make_embeddings_df(spark, []))
        .search(queries_df)
        .collect()
        == []
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_grouping_and_search_handle_empty_and_tiny_inputs(spark, count):
    points = np.eye(3)[:count] + 10
    embeddings = make_embeddings_df(spark, enumerate(points.tolist()))
    assert_rows(
        embedding_groups(embeddings).drop("audited_recall"), brute_force_groups(points)
    )
    result = graph_search.build_index(embeddings).search(
        embeddings.toDF("query_id", "embedding"), exclude_own_id=True
    )
    assert_rows(
        result.drop("audited_recall"),
        [row for query_id in range(count) for row in brute_force_knn(points, query_id)],
    )


def test_dedup_and_knn_queries_match_brute_force_on_sample_data(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    assert collect_sorted_rows(
        queries.embedding_near_duplicates(spark, data_dir).drop("audited_recall")
    ) == brute_force_groups(points)
    expected = [
        row
        for query_id in range(0, len(points), 100)
        for row in brute_force_knn(points, query_id)
    ]
    assert_rows(
        queries.nearest_neighbours(spark, data_dir).drop("audited_recall"),
        expected,
        tolerance=1e-12,
    )


def test_dedup_query_finds_near_duplicates_added_to_sample_data(
    spark, data_dir, tmp_path
):
    points = np.array(
        [row["embedding"] for row in read_table_rows(data_dir, "embeddings")]
    )
    # Synthetic duplicates, ranging from exact copies to ones below the similarity threshold.
    noise = np.linspace(0, 0.5, 90)[:, None] * np.random.default_rng(13).normal(
        size=(90, points.shape[1])
    )
    points = np.vstack([points, np.tile(points[:30], (3, 1)) + noise * points.std()])
    make_embeddings_df(spark, enumerate(points.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    groups = collect_sorted_rows(
        queries.embedding_near_duplicates(spark, str(tmp_path)).drop("audited_recall")
    )
    assert (
        groups == brute_force_groups(points)
        and 40 < sum(not is_canonical for *_, is_canonical in groups) < 90
    )
