"""Test the suffix array against a naive sort and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.support import random_text, make_documents_df, with_conflicting_columns
from tests.support import assert_rows, read_table_rows

BYTES = st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=60).map(
    bytes
)


@settings(deadline=None)
@given(BYTES, st.integers(1, 70))
def test_two_stage_suffix_sort_matches_naive_sort(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert common_prefix_lengths(text, order, depth).tolist() == expected_lcp


def reference_substring_dedup(rows, window):
    """Yield (doc_id, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[start : start + window])
        for _, data in encoded
        for start in range(len(data) - window + 1)
    )
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if window_counts[hash(data[start : start + window])] > 1:
                removed_mask[start : start + window] = True
        n_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        yield doc_id, len(data), int(removed_mask.sum()), int(n_spans), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def summary(cleaned):
    return cleaned.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept"
    )


def test_substring_dedup_handles_edge_case_rows(spark):
    passage = random_text(1, 60)[:200]
    text_to_split = random_text(2, 60)[:300]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:199]})"),
        *[(4, text_to_split), (5, text_to_split[:150]), (6, text_to_split[150:])],
        *[
            (7, "a" * 201),
            (8, "b" * 200),
            (9, "\0" * 3_000 + "end"),
            (10, "to and fro " * 500),
        ],
        *[(11, "é" + random_text(3, 50)), (12, "ũ" + random_text(3, 50))],
        *[(13, random_text(4, 50))] * 2,
        *[
            (13, random_text(5, 50)),
            (None, random_text(6, 50)),
            (None, passage),
            (14, ""),
            (15, None),
        ],
        (16, random_text(7, 60_000) + random_text(7, 60_000)[30_000:70_000] + "!"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows),
        "owner",
        "version",
        "spans",
        "kept",
        "shard",
        "origin",
    )
    cleaned = remove_repeated_substrings(documents)
    assert_rows(summary(cleaned), reference_substring_dedup(rows, 200))
    assert_rows(
        cleaned.filter("doc_id IN (1, 11, 15)").select("doc_id", "text", "spans"),
        [
            (1, "<>", "the caller's"),
            (11, "�", "the caller's"),
            (15, None, "the caller's"),
        ],
    )


@pytest.mark.parametrize(("window", "max_shard_bytes"), [(12, 40), (200, 1_000)])
def test_oversized_shards_are_split_without_losing_matches(
    spark, window, max_shard_bytes
):
    rng = random.Random(window)
    shared_text = random_text(8, 70)

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = list(
        enumerate(
            [
                random_padding()
                + shared_text[: rng.choice([150, 199, 400])]
                + random_padding()
                for _ in range(150)
            ]
        )
    )
    cleaned = remove_repeated_substrings(
        make_documents_df(spark, rows), window, max_shard_bytes
    )
    assert_rows(summary(cleaned), reference_substring_dedup(rows, window))


def test_substring_dedup_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (*fields, hashlib.sha256(remaining).hexdigest())
        for *fields, remaining in reference_substring_dedup(rows, 200)
    ]
    assert_rows(queries.repeated_substrings_removed(spark, data_dir), expected)
