"""Test SimHash fingerprints, anchor points and connected components against brute-force references."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.components import with_components
from tallyhouse.llm.simhash import (
    explode_anchors,
    find_similar_fingerprints,
    simhash,
    simhash_groups,
)
from tallyhouse.runtime import create_small_df
from tests.llm.support import (
    fingerprint_components,
    reference_simhash,
    random_text,
    reference_components,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows, settings, read_table_rows


def to_signed_int64(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def test_simhash_of_single_shingle_equals_shingle_hash(spark):
    texts = make_documents_df(spark, [(1, " One\t\vTWO\r\nÉté x "), (2, "Short")])
    hashes = (
        spark.range(1)
        .select(F.xxhash64(F.lit("one two Été x")), F.xxhash64(F.lit("short")))
        .first()
    )
    assert collect_sorted_rows(texts.select("doc_id", simhash("text"))) == [
        (1, hashes[0]),
        (2, hashes[1]),
    ]


def test_simhash_groups_handles_edge_case_rows(spark):
    long_text = random_text(1, 120_000)
    texts = {
        1: long_text,
        2: long_text.upper() + " more",
        3: None,
        4: "",
        5: " \n",
        6: "a b c d",
        7: "two words",
        8: random_text(2, 9),
    }
    rows = [
        *texts.items(),
        (6, texts[6]),
        (None, texts[7]),
        (None, "no id and no twin"),
    ]
    components = fingerprint_components(
        {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    )
    assert (components[2], components[5]) == (1, 3)
    component_by_text = {text: components[doc_id] for doc_id, text in texts.items()}
    groups = simhash_groups(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "node", "component_id"
        )
    )
    assert_rows(
        groups,
        [
            (
                doc_id,
                to_signed_int64(reference_simhash(text)),
                component_by_text.get(text),
            )
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_anchor_join_matches_brute_force_with_dense_clusters(spark, distance):
    rng, points = random.Random(distance), {}
    for bits in [range(64)] * 30 + [range(27, 37)] * 2 + [[0, 1, 2, 31, 61, 62, 63]]:
        centre = rng.getrandbits(64)
        for _ in range(8 if len(bits) == 64 else 60):
            points[len(points)] = centre ^ sum(
                1 << bit for bit in rng.sample(bits, rng.randint(0, 4))
            )
    fingerprints_df = create_small_df(
        spark,
        [(node, to_signed_int64(x)) for node, x in points.items()],
        "node bigint, fingerprint bigint",
    )
    adjacency_lists = collect_sorted_rows(
        find_similar_fingerprints(fingerprints_df, distance, block_size=5)
    )
    expected_pairs = {
        (a, b)
        for a in points
        for b in range(a)
        if (points[a] ^ points[b]).bit_count() <= distance
    }
    assert {
        (node, neighbour)
        for node, neighbours in adjacency_lists
        for neighbour in neighbours
    } == expected_pairs
    assert max(len(neighbours) for _, neighbours in adjacency_lists) < 20


def test_each_fingerprint_half_has_one_home_anchor_and_bounded_replication(spark):
    fingerprints_df = spark.range(2_000).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    )
    assert explode_anchors(fingerprints_df, 1).count() == 4_000
    assert explode_anchors(fingerprints_df, 2).count() == pytest.approx(
        31 * 2_000, rel=0.02
    )


def test_finds_long_chain_and_large_star_components_across_partitions(spark):
    nodes = random.Random(3).sample(range(-1_000, 1_000), 700)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *[(nodes[200], leaf) for leaf in nodes[200:690]],
    ]
    adjacency_df = create_small_df(
        spark,
        [(src, [dst]) for src, dst in edges],
        "node bigint, neighbours array<bigint>",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_components(
            create_small_df(spark, zip(nodes), "node bigint"),
            adjacency_df.repartition(8),
        )
    assert_rows(result, reference_components(nodes, edges).items())


def test_simhash_groups_handles_empty_input(spark):
    assert simhash_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    components = fingerprint_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(queries.text_near_duplicates(spark, data_dir), expected)
