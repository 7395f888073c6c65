"""Tests for rebatching Arrow record batches and chunking texts."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import chunk_texts, rebatch_by_key


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_preserves_rows_and_key_groups(keys, input_size, target_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(input_size), "key", target_size)
    ]
    assert sum(batches, []) == sorted(keys)
    assert all(earlier[-1] < later[0] for earlier, later in zip(batches, batches[1:]))
    assert all(batch_keys.index(batch_keys[-1]) < target_size for batch_keys in batches)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abc", max_size=30)),
    st.integers(1, 9),
    st.integers(1, 5),
)
def test_each_window_appears_in_exactly_one_chunk(texts, size, width):
    def windows(row, offset, text):
        return [
            (row, offset + i, text[i : i + width])
            for i in range(len(text or "") - width + 1)
        ]

    actual = [
        window
        for group in chunk_texts(texts, size, width - 1)
        for chunk in zip(*group)
        for window in windows(*chunk)
    ]
    assert actual == [
        window for row, text in enumerate(texts) for window in windows(row, 0, text)
    ]
