"""Test the Merkle manifest against a reference tree built entirely in memory."""

import hashlib
from collections import defaultdict

import pytest

from tallyhouse.llm import merkle, queries
from tallyhouse.runtime import create_small_df
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import (
    assert_rows,
    collect_records,
    collect_sorted_rows,
    read_table_rows,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes):
    """Return the root and each leaf's proof path, as (left siblings, right siblings) per level."""
    positions, paths = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, positions):
            path.append((nodes[i - i % 16 : i], nodes[i + 1 : i - i % 16 + 16]))
        nodes, positions = [
            digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)
        ], [i // 16 for i in positions]
    return nodes[0], paths


def reference_proofs(rows):
    """Yield each row with its source's subroot, the root and its proof path."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    trees = [
        (
            rows_by_source[source],
            *reference_merkle_tree([*map(leaf_of, rows_by_source[source])]),
        )
        for source in sorted(rows_by_source)
    ]
    root, subroot_paths = reference_merkle_tree([subroot for _, subroot, _ in trees])
    for (source_rows, subroot, leaf_paths), subroot_path in zip(trees, subroot_paths):
        yield from (
            (row, subroot, root, path + subroot_path)
            for row, path in zip(source_rows, leaf_paths)
        )


def assert_proofs(results, rows):
    expected = []
    for row, subroot, root, path in reference_proofs(rows):
        proof = ["".join(left + right) for left, right in path], [
            len(left) for left, _ in path
        ]
        expected.append((row[0], leaf_of(row), subroot, root, *proof, root, True))
    assert_rows(results.drop("source", "position"), expected)


@pytest.mark.parametrize("height", [1, 2])
def test_proofs_match_reference_for_varied_tree_shapes_and_edge_cases(spark, height):
    sizes = {None: 2, "": 1, "Z": 16, "a": 17, "é": 256, "￿": 257, "😀": 33, "hot": 600}
    sizes |= {f"s{number}": 1 for number in range(9)}
    rows = [
        (7 * i - 50, source, "en", 3, f"Text {i}")
        for source, size in sizes.items()
        for i in range(size)
    ]
    rows += [
        (None, "hot", None, None, None),
        (2**62 + 1, "hot", "", 0, ""),
        (1, "hot", "fr", 1, "é" * 500_000),
    ]
    rows += [rows[-4], rows[-4], (*rows[-4][:4], "the same id")]
    documents = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA),
        "node",
        "position",
        "serial",
        "superblock",
        "leaf",
    )
    results = merkle.build_manifest(documents, height).verify(documents)
    assert_proofs(results, rows)
    assert "FlatMapCoGroupsInPandas" in get_executed_plan(
        results
    ) and "Broadcast" not in get_executed_plan(results)


def test_saved_manifest_detects_changed_removed_and_added_rows(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 1, f"Text {i}") for i in range(40)]
    merkle.build_manifest(create_small_df(spark, rows, DOCUMENTS_SCHEMA)).save(
        str(tmp_path)
    )
    manifest = merkle.load_manifest(spark, str(tmp_path))
    # Simulate tampering: change a text's case, move a row to another source, drop one row and add another.
    tampered_rows = [
        (0, "s0", "en", 1, "text 0"),
        (1, "s0", *rows[1][2:]),
        *rows[3:],
        (40, *rows[2][1:]),
    ]
    results = {
        row["doc_id"]: row
        for row in collect_records(
            manifest.verify(create_small_df(spark, tampered_rows, DOCUMENTS_SCHEMA))
        )
    }
    assert [doc_id for doc_id in range(40) if not results[doc_id]["verified"]] == [
        0,
        1,
        2,
    ] and len(results) == 40
    proof = results[0]["siblings"], results[0]["places"]
    assert merkle.fold(leaf_of(rows[0]), *proof) == manifest.root
    assert (
        merkle.fold(leaf_of(tampered_rows[0]), *proof) == results[0]["folded_root"]
        and results[2]["folded_root"] is None
    )
    assert collect_sorted_rows(
        manifest.unlisted(create_small_df(spark, tampered_rows, DOCUMENTS_SCHEMA))
    ) == [(0,), (1,), (40,)]


def test_manifest_diff_matches_row_changes(spark):
    rows = [
        (i, ["kept", "edited", None][i % 3], "en", 1, f"Text {i}") for i in range(90)
    ]
    rows += [(None, None, None, None, None), (95, "gone", "en", 0, ""), *[rows[10]] * 3]
    # Simulate edits: update a text, move a row to a new source, drop a row, remove two duplicates and add a row.
    updates = {1: (*rows[1][:4], "Other"), 2: (2, "new", *rows[2][2:])}
    updated_rows = [updates.get(row[0], row) for row in rows[:90] if row[0] != 5] + [
        rows[10],
        (99, None, "en", 1, "x"),
    ]
    before, after, empty = (
        merkle.build_manifest(
            create_small_df(spark, snapshot, DOCUMENTS_SCHEMA).coalesce(2), height
        )
        for snapshot, height in ((rows, 1), (updated_rows, 3), ([], 3))
    )
    expected = [
        (1, "changed", 1, 1),
        (2, "changed", 1, 1),
        (10, "removed", 2, 0),
        (99, "added", 0, 1),
    ]
    assert_rows(
        before.changes(after),
        expected + [(doc_id, "removed", 1, 0) for doc_id in (None, 5, 95)],
    )
    assert empty.changes(after).groupBy("change").sum("rows_added").collect() == [
        ("added", len(updated_rows))
    ]
    assert after.changes(after).collect() == [] and "parquet" not in get_executed_plan(
        after.changes(after)
    )


def test_root_is_leaf_for_single_document_and_none_for_empty_input(spark):
    single_df, empty_df = (
        create_small_df(spark, rows, DOCUMENTS_SCHEMA)
        for rows in ([(1, "a", "en", 1, "x")], [])
    )
    leaf = digest("1:1", "1:a", "2:en", "1:1", "1:x")
    assert_rows(
        merkle.build_manifest(single_df).verify(single_df),
        [(1, "a", 0, leaf, leaf, leaf, [], [], leaf, True)],
    )
    manifest = merkle.build_manifest(empty_df)
    assert manifest.root is None and manifest.verify(single_df).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    rows = [
        tuple(row[name] for name in merkle.FIELDS)
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_proofs(queries.document_proofs(spark, data_dir), rows)
