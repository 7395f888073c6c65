"""Test tokenisation against the reference tokenizer and sequence packing with round-trip checks."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing, queries
from tallyhouse.llm.tokens import TextEncoder, read_vocabulary
from tests.llm.support import (
    reference_token_ids,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_records, read_table_rows

# Synthetic fragments that cover edge cases in text splitting and lowercasing.
TEXT_FRAGMENTS = [
    *"aZÉÿßİΣ.,!*'\"7 \t\n\v\x1c\x85 ̌東😀",
    "'s",
    "'LL",
    "J",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)


@cache
def encoder(name):
    return TextEncoder(read_vocabulary(name))


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(name, by_word, texts):
    assert encoder(name).by_word == by_word
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


def test_split_into_pieces_matches_known_values():
    pieces = np.column_stack(
        packing.split_into_pieces(np.array([1, 200, 251]), capacity=100)
    ).tolist()
    assert pieces == [
        [0, 0, 1],
        [1, 0, 100],
        [1, 100, 100],
        [2, 0, 100],
        [2, 100, 100],
        [2, 200, 51],
    ]


def test_differencing_matches_known_values():
    lengths = np.array([8, 7, 6, 5, 4])
    assert packing.partition_by_differencing(lengths, 2).tolist() == [0, 1, 0, 1, 1]
    assert packing.partition_by_differencing(lengths, 3).tolist() == [0, 1, 2, 2, 1]
    # Two windows would hold 14 and 16 tokens, so capacity 15 adds a third unless that exceeds the padding limit.
    assert [
        len(set(packing.fill_windows(lengths, capacity, 1)[1]))
        for capacity in (30, 16, 15)
    ] == [1, 2, 3]
    assert len(set(packing.fill_windows(lengths, 15)[1])) == 2
    with pytest.raises(ValueError, match="does not fit"):
        packing.fill_windows(lengths, 7)


def reference_karmarkar_karp(lengths, n_windows):
    """Return the non-zero window sums from merging full partitions, largest spread first with ties broken by index."""
    partitions = [
        (index, [0] * (n_windows - 1) + [length])
        for index, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        (index, left), (_, right), *partitions = sorted(
            partitions, key=lambda p: (p[1][0] - p[1][-1], p[0])
        )
        partitions.append((index, sorted(a + b for a, b in zip(left, right[::-1]))))
    return [total for total in partitions[0][1] if total]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 50), min_size=1), st.integers(1, 9))
def test_differencing_matches_reference_karmarkar_karp(lengths, n_windows):
    sums = np.bincount(
        packing.partition_by_differencing(np.array(lengths), n_windows), lengths
    )
    assert sorted(sums[sums > 0]) == reference_karmarkar_karp(lengths, n_windows)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), min_size=1), st.sampled_from([0, 0.1, 1]))
def test_fill_windows_respects_capacity_and_preserves_tokens(lengths, max_padding):
    parts, window_ids = packing.fill_windows(np.array(lengths), 40, max_padding)
    assert np.bincount(window_ids, parts.length).max() <= 40
    tokens = [
        (item, start + offset)
        for item, start, length in zip(*parts)
        for offset in range(length)
    ]
    assert tokens == [
        (item, offset)
        for item, length in enumerate(lengths)
        for offset in range(length)
    ]


@pytest.mark.parametrize("count", [300, 900])
@pytest.mark.parametrize(
    ("shortest", "longest"),
    [(700, 700), (1_025, 1_025), (1_100, 1_500), (2_000, 2_040)],
)
def test_padding_and_splits_are_bounded_for_hard_to_pack_lengths(
    shortest, longest, count
):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, count)
    parts, window_ids = packing.fill_windows(lengths, 2_048)
    assert lengths.sum() > 0.985 * 2_048 * len(set(window_ids)) and len(
        parts.item
    ) < count + 5 * len(set(window_ids))


def test_pieces_that_fit_are_not_split():
    assert (
        len(packing.fill_windows(np.tile([1_500, 548, 2_048], 200), 2_048)[0].item)
        == 600
    )


def group_and_assert_contiguous(pieces, key_col, offset_col):
    """Group pieces by key in offset order, asserting that each group is contiguous from offset 0."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous["length"] for previous in grouped[piece[key_col]]
        )
        grouped[piece[key_col]].append(piece)
    return grouped


def test_packing_round_trips_edge_case_rows(spark):
    rows = [(i, random_text(i, 3 * i)) for i in range(40)] + [
        (40, None),
        (None, "no id"),
        (41, random_text(1, 9_000)),
    ]
    rows += [(42, "the same row")] * 2
    documents = with_conflicting_columns(
        make_documents_df(spark, rows),
        "start",
        "ids",
        "offset",
        "piece_no",
        "group",
        "place",
    )
    pieces = packing.token_pieces(
        documents, read_vocabulary(queries.VOCABULARY_FILE), 1, capacity=64
    )
    packed = packing.pack(pieces, capacity=64, group_sequences=50)
    result = collect_records(packed)
    assert {piece["piece_no"] for piece in result} == {"the caller's"}
    duplicates = [
        enumerate(np.frombuffer(piece["ids"], "<u4"), piece["start"])
        for piece in result
        if piece["doc_id"] == 42
    ]
    assert sorted(token for piece in duplicates for token in piece) == sorted(
        [*enumerate([*reference_token_ids("the same row"), 1])] * 2
    )
    by_document = group_and_assert_contiguous(
        [piece for piece in result if piece["doc_id"] != 42], "doc_id", "start"
    )
    for doc_id, text in rows[:-2]:
        assert (
            b"".join(piece["ids"] for piece in by_document[doc_id])
            == np.uint32([*reference_token_ids(text), 1]).tobytes()
        )
    by_sequence = group_and_assert_contiguous(result, "sequence_id", "offset")
    for sequence in collect_records(
        packing.assemble_sequences(packed, pad_id=0, capacity=64)
    ):
        content = b"".join(
            piece["ids"] for piece in by_sequence.pop(sequence["sequence_id"])
        )
        assert len(content) == 4 * sequence["n_tokens"] <= 256
        assert sequence["ids"] == (
            content
            if sequence["n_tokens"].bit_count() == 1
            else content.ljust(256, b"\0")
        )
    assert not by_sequence


def test_packing_handles_empty_input(spark):
    pieces = packing.token_pieces(
        make_documents_df(spark, []), read_vocabulary(queries.VOCABULARY_FILE), 1
    )
    assert packing.pack(pieces).collect() == []


def test_query_packs_each_token_once_with_low_padding(spark, data_dir):
    pieces = collect_records(queries.packed_pieces(spark, data_dir))
    by_document = group_and_assert_contiguous(pieces, "doc_id", "start")
    for row in read_table_rows(data_dir, "documents"):
        ids, doc_pieces = (
            np.array([*reference_token_ids(row["text"]), 1], "<u4"),
            by_document[row["doc_id"]],
        )
        assert (
            {piece["doc_tokens"] for piece in doc_pieces}
            == {sum(piece["length"] for piece in doc_pieces)}
            == {len(ids)}
        )
        assert all(
            piece["ids_crc32"] == zlib.crc32(ids[piece["start"] :][: piece["length"]])
            for piece in doc_pieces
        )
    sizes = [
        sum(piece["length"] for piece in group)
        for group in group_and_assert_contiguous(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(sizes) <= 2048 and np.mean(sizes) >= 0.99 * 2048


def test_query_keeps_padding_low_when_documents_exceed_half_capacity(spark, tmp_path):
    text = " ".join(["word"] * 1_024)
    make_documents_df(spark, [(doc_id, text) for doc_id in range(200)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = collect_records(queries.packed_pieces(spark, str(tmp_path)))
    assert {piece["doc_tokens"] for piece in pieces} == {1_025} and len(
        group_and_assert_contiguous(pieces, "sequence_id", "offset")
    ) == 101
