"""Tests for row operators, aggregates, hierarchies and tree reduction."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import aggregates, hierarchy, joins, partials, rows
from tallyhouse.runtime import create_small_df
from tests.support import assert_rows, collect_sorted_rows


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(
        rows.MissingColumnsError, match="people lacks required columns: name, org"
    ):
        rows.require_columns(spark.range(1), ["ID", "name", "org"], "people")


def test_rename_columns_can_swap_names(spark):
    renamed_df = rows.rename_columns(
        create_small_df(spark, [(1, 2)], "a int, b int"),
        {"a": "b", "b": "Job Level / Grade"},
    )
    assert renamed_df.first().asDict() == {"b": 1, "Job Level / Grade": 2}


def test_exclude_matching_is_case_sensitive_and_keeps_nulls(spark):
    names_df = create_small_df(
        spark, [("Test One",), ("Testuvo",), ("latest",), (None,)], "name string"
    )
    assert_rows(rows.exclude_matching(names_df, "name", "Test"), [("latest",), (None,)])


def test_nan_counts_as_missing(spark):
    df = create_small_df(
        spark, [(1, 4.0), (2, None), (3, math.nan)], "id int, x double"
    )
    missing_df, present_df = rows.split_on_missing(df, "x")
    assert (
        collect_sorted_rows(missing_df, "id"),
        collect_sorted_rows(present_df, "id"),
    ) == ([(2,), (3,)], [(1,)])


def test_keep_first_treats_null_keys_as_equal(spark):
    df = create_small_df(
        spark, [(None, 2), (None, 1), ("a", 5), ("a", 5), ("a", 6)], "k string, n int"
    )
    assert_rows(rows.keep_first(df, ["k"], ["n"]), [(None, 1), ("a", 5)])


def test_skew_safe_left_join_matches_standard_left_join(spark):
    left_df = create_small_df(
        spark, [(1, "x"), (1, "x"), (2, "y"), (None, "z")], "k int, l string"
    )
    right_df = create_small_df(
        spark, [(1, "p"), (1, "q"), (3, "r"), (None, "s")], "k int, r string"
    )
    assert collect_sorted_rows(
        joins.skew_safe_left_join(left_df, right_df, ["k"])
    ) == collect_sorted_rows(left_df.join(right_df, "k", "left"))


def test_join_group_summary_supports_grouped_and_global_aggregates(spark):
    df = create_small_df(spark, [(None, 1), (None, 2), ("a", 4)], "g string, n int")
    total = F.sum("n").alias("total")
    assert_rows(
        joins.join_group_summary(df, df.groupBy("g").agg(total), ["g"]),
        [(None, 1, 3), (None, 2, 3), ("a", 4, 4)],
    )
    assert_rows(
        joins.join_group_summary(df, df.agg(total), []),
        [(None, 1, 7), (None, 2, 7), ("a", 4, 7)],
    )


def test_value_counts_and_bucket_counts(spark):
    labels_df = create_small_df(
        spark,
        [("g", label) for label in ("a", "a", "b", "b", "", None)],
        "g string, label string",
    )
    assert_rows(
        aggregates.value_counts(labels_df, "label", ["g"]),
        [("g", "a", 2, 1), ("g", "b", 2, 1), ("g", "", 1, 3)],
    )
    assert_rows(
        aggregates.bucket_counts(labels_df, "label", ["a", "absent"], "rest"),
        [(2, 0, 4)],
    )


def test_pivot_mean(spark):
    ratings_df = create_small_df(
        spark,
        [(1, 1, 2.0), (1, 1, 5.0), (1, 9, 1.0), (1, None, 1.0)],
        "who int, q int, r double",
    )
    assert_rows(
        aggregates.pivot_mean(ratings_df, ["who"], "q", "r", {1: "q1", 2: "q2"}),
        [(1, 3.5, None)],
    )


def test_column_moments_use_finite_values_only(spark):
    df = create_small_df(
        spark,
        [(1, math.inf), (2, 7), (3, math.nan), (None, None)],
        "a int, `b.c` double",
    )
    assert_rows(
        aggregates.column_moments(df, ["a", "b.c"]),
        [("a", 3, 1, 2.0, 1.0), ("b.c", 1, 3, 7.0, None)],
    )
    assert_rows(
        aggregates.column_moments(df.limit(0), ["a"]), [("a", 0, 0, None, None)]
    )


@pytest.mark.parametrize(
    "bytes_per_task", [1, partials.MERGE_BYTES], ids=["at once", "as a tree"]
)
def test_partial_aggregates_are_merged_by_key(spark, bytes_per_task):
    def aggregate_partition(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return [(parity, (1, ids[ids % 2 == parity].sum())) for parity in (0, 1)]

    def merge(left, right):
        return left[0] + right[0], left[1] + right[1]

    merged = partials.reduce_partitions(
        spark.range(100, numPartitions=7), aggregate_partition, merge, 7, bytes_per_task
    )
    assert merged == {0: (7, 2_450), 1: (7, 2_500)}


def generate_parent_map(seed):
    """Generate a random node-to-parent map.

    Includes branching trees, a 70-node chain, cycles of several lengths with descendants,
    and null, self-referencing and dangling parent IDs.
    """
    rng = random.Random(seed)
    parents = {i: rng.randrange(i) for i in range(3, 120)} | {0: None, 1: 1, 2: 9_999}
    parents |= {i: i - 1 for i in range(120, 190)}
    for start, length in ((200, 2), (210, 4), (220, 21)):
        parents |= {start + i: start + (i + 1) % length for i in range(length)}
    parents |= {
        i: rng.choice([200, 211, 230, i - 1, i - 1, i - 1]) for i in range(241, 300)
    }
    id_map = dict(zip(parents, rng.sample(range(1_000), len(parents))))
    return {
        id_map[node]: id_map.get(parent, parent) for node, parent in parents.items()
    }


def trace_ancestors(parents, node):
    """Return the node followed by its distinct ancestors, and whether that path reaches a cycle."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] in path[:-1]


HIERARCHIES = {
    "mixed": generate_parent_map(3),
    "no loops": {1: None, 2: 1, 3: 2},
    "only a loop": {1: 2, 2: 3, 3: 1},
    "empty": {},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_hierarchy_operators_match_reference_traversal(spark, parents):
    nodes_df = create_small_df(
        spark,
        [(node, parent, node % 7) for node, parent in parents.items()],
        "id long, up long, w long",
    )
    expected_roots, expected_totals = [], Counter()
    for node in parents:
        path, has_cycle = trace_ancestors(parents, node)
        expected_roots.append(
            (node, None, None, True)
            if has_cycle
            else (node, path[-1], len(path) - 1, False)
        )
        expected_totals.update(dict.fromkeys(path[1:], node % 7))
    assert_rows(
        hierarchy.find_roots(nodes_df, "id", "up").drop("up", "w"), expected_roots
    )
    assert_rows(
        hierarchy.descendant_totals(nodes_df, "id", "up", ["w"]),
        [(node, expected_totals[node]) for node in parents],
    )
