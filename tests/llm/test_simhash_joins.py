"""Test that tables that grow with the corpus are never broadcast, regardless of file size."""

from tallyhouse.llm import components, simhash
from tallyhouse.runtime import materialise
from tests.llm.support import make_documents_df
from tests.test_scale import get_executed_plan


def test_anchor_join_uses_sort_merge_join(spark):
    fingerprints_df = materialise(
        spark.range(500).selectExpr("id AS node", "xxhash64(id) AS fingerprint"),
        "points",
    )
    (join_line,) = [
        line
        for line in get_executed_plan(
            simhash.find_similar_fingerprints(fingerprints_df, 3)
        ).splitlines()
        if "Inner" in line
    ]
    assert "SortMergeJoin" in join_line


def test_component_and_group_joins_do_not_broadcast(spark):
    adjacency_df = spark.range(1, 5).selectExpr("id AS node", "array(0L) AS neighbours")
    assert "Broadcast" not in get_executed_plan(
        components.with_components(spark.range(9).toDF("node"), adjacency_df)
    )
    assert "Broadcast" not in get_executed_plan(
        simhash.simhash_groups(make_documents_df(spark, [(1, "a b c"), (2, "a b c")]))
    )
