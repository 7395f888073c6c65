"""Helpers to split a task's Arrow batches into bounded chunks and convert ragged arrays to and from NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import AnyStr, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def list_lengths(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(list_array).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, ending each batch at the first key boundary at or after ``target_rows``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > target_rows:
            merged, offset = pa.concat_batches(buffered), 0
            group_starts = find_run_starts(merged[key].to_numpy())
            while (
                split_index := np.searchsorted(group_starts, offset + target_rows)
            ) < len(group_starts):
                yield merged[offset : group_starts[split_index]]
                offset = group_starts[split_index]
            buffered = [merged[offset:]]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


class TextChunks(NamedTuple):
    """A batch of text chunks, each with its source row index and its offset in that row's text."""

    rows: np.ndarray
    offsets: np.ndarray
    parts: tuple

    @property
    def lengths(self) -> np.ndarray:
        """The length of each chunk."""
        return np.fromiter(map(len, self.parts), np.int64, len(self.parts))


def chunk_texts(
    texts: Iterable[AnyStr | None], chunk_size: int, overlap: int = 0
) -> Iterator[TextChunks]:
    """Yield batches of about ``chunk_size`` elements, splitting longer texts with a stride of ``chunk_size``.

    Consecutive chunks share ``overlap`` elements, so every window of ``overlap + 1`` falls in exactly one chunk.
    Texts that are null or shorter than one window produce no chunks.
    """
    buffered, buffered_size = [], 0

    def build_batch() -> TextChunks:
        row_indices, offsets, chunks = zip(*buffered)
        return TextChunks(np.array(row_indices), np.array(offsets), chunks)

    for row_index, text in enumerate(texts):
        for offset in range(0, len(text or "") - overlap, chunk_size):
            buffered.append(
                (
                    row_index,
                    offset,
                    chunk := text[offset : offset + chunk_size + overlap],
                )
            )
            buffered_size += len(chunk)
            if buffered_size >= chunk_size:
                yield build_batch()
                buffered, buffered_size = [], 0
    if buffered:
        yield build_batch()


def one_by_one(column: pa.Array) -> Iterator:
    """Lazily convert a column's values to Python objects, to avoid holding them all in memory."""
    return (value.as_py() for value in column)


def map_characters(text: str, char_to_int: Callable[[str], int]) -> np.ndarray:
    """Map each character to an integer, calling ``char_to_int`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    lookup_table = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        char_to_int(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points]
