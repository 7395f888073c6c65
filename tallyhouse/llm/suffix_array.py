"""Two-stage suffix array construction and longest common prefix (LCP) computation for a single shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import positions_in_runs, find_run_starts

_BYTE_VALUES = 256


def _prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of each suffix, zero-padded."""
    return sliding_window_view(np.pad(text, (0, depth)), depth)[suffixes]


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than their successor), determined by the next differing byte."""
    run_starts = find_run_starts(text)
    is_s_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(text)))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty byte array, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes are sorted by comparison. They go at the end of their first-byte bucket. L-type
    suffixes are placed by induced sorting: each sorts after its successor, so a single scan of the buckets
    visits those successors in order and inserts each predecessor at the head of its own bucket.
    """
    is_s_type = _is_s_type(text)
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        _prefixes(text, s_suffixes, depth)
        .view(f"S{depth}")
        .ravel()
        .argsort(kind="stable")
    ]

    bucket_sizes = np.bincount(text, minlength=_BYTE_VALUES)
    bucket_ends = np.cumsum(bucket_sizes)
    heads = bucket_ends - bucket_sizes
    tails = bucket_ends - np.bincount(text[s_suffixes], minlength=_BYTE_VALUES)
    order = np.empty(len(text), np.int64)

    def insert_suffixes(suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Write suffixes to their buckets starting at ``offsets``, and return the updated offsets."""
        first_bytes = text[suffixes]
        counts = np.bincount(first_bytes, minlength=_BYTE_VALUES)
        order[np.repeat(offsets, counts) + positions_in_runs(counts)] = suffixes[
            first_bytes.argsort(kind="stable")
        ]
        return offsets + counts

    insert_suffixes(s_suffixes, tails)
    heads = insert_suffixes(np.array([len(text) - 1]), heads)
    follows_l_type = np.append(False, ~is_s_type[:-1])
    cursor = 0
    for bucket in np.flatnonzero(bucket_sizes):
        while cursor < bucket_ends[bucket]:
            # A run of equal bytes induces suffixes into the current bucket, so scan only the filled part.
            filled_end = (
                heads[bucket] if heads[bucket] < tails[bucket] else bucket_ends[bucket]
            )
            successors = order[cursor:filled_end]
            cursor = filled_end
            heads = insert_suffixes(successors[follows_l_type[successors]] - 1, heads)
    return order


def common_prefix_lengths(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length in bytes of each adjacent pair of ``suffixes``, capped at ``depth``."""
    prefixes = _prefixes(text, suffixes, depth + 1)
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, depth] = True
    return np.minimum(
        mismatches.argmax(axis=1), len(text) - np.maximum(suffixes[1:], suffixes[:-1])
    )
