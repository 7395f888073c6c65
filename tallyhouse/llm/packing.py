"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are split into full-length pieces plus a remainder. The pieces are partitioned, in the caller's order,
into groups of a few hundred sequences. Each group is packed independently, so work and memory per task do not grow
with the corpus, and the input order (such as that of a mixture) is preserved across groups.

Differencing starts with the minimum number of windows that could hold a group and adds more whenever one
overflows. Once the padding budget is exhausted, the longest piece of each overflowing window is split instead.
"""

from __future__ import annotations

import heapq
import itertools
from bisect import insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.llm.batches import (
    list_lengths,
    list_values,
    lengths_to_offsets,
    positions_in_runs,
    find_run_starts,
)
from tallyhouse.llm.components import build_star_forest
from tallyhouse.llm.tables import with_merge_join_hint, unique_column_name
from tallyhouse.llm.tokens import TextEncoder
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.operators.ordering import ascending, running_sum
from tallyhouse.runtime import materialise, get_target_parallelism

ID_BYTES = 4

# Fraction by which the window count may exceed the minimum before pieces are split.
MAX_PADDING = 0.005

# A split-off tail is divided into a half and two quarters, provided each has at least this many tokens.
MIN_FILLER_LENGTH = 4

# An almost exactly full group may never balance. After this many attempts, restart with one more window.
_MAX_ATTEMPTS = 10

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_PLACEMENT_COLUMNS = ("skip", "length", "sequence_id", "offset")
_DOCUMENTS_PER_BATCH = 1024

# Each piece counts as at least this fraction of a sequence, which bounds the number of pieces per group.
_MIN_SHARE = 1 / 128


def split_into_pieces(
    doc_tokens: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents into full-length pieces plus a remainder; return each piece's document, start and length."""
    counts = -(-doc_tokens // capacity)
    document = np.repeat(np.arange(len(doc_tokens)), counts)
    start = positions_in_runs(counts) * capacity
    return document, start, np.minimum(doc_tokens[document] - start, capacity)


def token_pieces(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split the ids into pieces of at most ``capacity`` tokens.

    ``vocabulary`` is the contents of a ``tokenizers`` file. Each piece has a ``start`` and ``length``, its document's
    ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers. These replace ``text`` and any
    columns with the same names; other columns are passed through. A null or empty text yields the single token
    ``end_id``, and every row is a separate document, even if its id is null or duplicated. Empty input yields no
    pieces. A text may be of any length that fits in one task.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    documents = documents.drop(*piece_schema.names).withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = StructType([*documents.drop("text").schema, *piece_schema])
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def build_pieces(rows: pa.RecordBatch, encoded: pa.ListArray) -> pa.RecordBatch:
        lengths = list_lengths(encoded)
        ids = np.insert(list_values(encoded), np.cumsum(lengths), end_id).astype(
            "<u4", copy=False
        )
        document, start, length = split_into_pieces(lengths + 1, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(length * ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.binary(), len(start), buffers)
        passthrough = [
            rows[name].take(document) for name in schema.names[: -len(piece_schema)]
        ]
        return pa.record_batch(
            [*passthrough, start, length, lengths[document] + 1, binary_ids],
            schema.names,
        )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(broadcast_vocabulary.value)
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            for i in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                yield build_pieces(
                    batch.slice(i, _DOCUMENTS_PER_BATCH),
                    encoded.slice(i, _DOCUMENTS_PER_BATCH),
                )

    return documents.mapInArrow(tokenise, schema)


def partition_by_differencing(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign items to ``num_windows`` windows with nearly equal sums. A window is identified by its first item.

    Each item starts as a partial partition with one non-empty window. The two partitions with the largest spread
    are merged, pairing the fullest window of one with the emptiest of the other, until one remains. A partition
    stores only its non-empty windows, sorted by ascending sum, each with a representative item.
    """
    partitions = [
        (-length, item, [(length, item)])
        for item, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(partitions)
    merged_pairs = []
    while len(partitions) > 1:
        (_, partition_id, target), (_, _, source) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        if len(target) < len(source):
            target, source = source, target
        # The fullest windows on each side pair with empty ones; only the emptiest `overlap` windows are combined.
        overlap = max(len(target) + len(source) - num_windows, 0)
        for i, (total, item) in enumerate(reversed(target[:overlap])):
            merged_pairs.append((item, source[i][1]))
            source[i] = (total + source[i][0], item)
        del target[:overlap]
        for window in source:
            insort(target, window)
        heapq.heappush(
            partitions,
            (
                (target[0][0] if len(target) == num_windows else 0) - target[-1][0],
                partition_id,
                target,
            ),
        )
    assignments, (children, roots) = np.arange(len(lengths)), build_star_forest(
        *np.array(merged_pairs, np.int64).reshape(-1, 2).T
    )
    assignments[children] = roots
    return assignments


class ItemParts(NamedTuple):
    """Ordered parts of items: each part's item index, offset within the item (``skip``) and length."""

    item: np.ndarray
    skip: np.ndarray
    length: np.ndarray


def _split_excess(
    parts: ItemParts, longest: np.ndarray, excess: np.ndarray
) -> ItemParts:
    """Split a tail off each part in ``longest`` and subdivide it into fillers.

    The tail is twice the window's excess over the mean, capped at half the part. This leaves the window as far
    below the mean as it was above, and gives differencing small parts to fill it with.
    """
    tail_length = np.minimum(2 * excess, parts.length[longest] // 2)
    offsets = lengths_to_offsets(parts.length)
    fillers = [
        tail_length // divisor * (tail_length >= divisor * MIN_FILLER_LENGTH)
        for divisor in (2, 4)
    ]
    split_points = offsets[longest + 1] - [tail_length, *fillers]
    bounds = np.union1d(offsets, split_points)
    source = offsets.searchsorted(bounds[:-1], side="right") - 1
    return ItemParts(
        parts.item[source],
        parts.skip[source] + bounds[:-1] - offsets[source],
        np.diff(bounds),
    )


def fill_windows(
    lengths: np.ndarray, capacity: int, max_padding: float = MAX_PADDING
) -> tuple[ItemParts, np.ndarray]:
    """Bin-pack items, splitting as needed. Return the parts and their windows, each identified by its first part."""
    if lengths.max(initial=0) > capacity:
        raise ValueError(
            f"A piece of {lengths.max()} tokens does not fit in a sequence of {capacity}."
        )
    parts = unsplit_parts = ItemParts(
        np.arange(len(lengths)), np.zeros_like(lengths), lengths
    )
    total = int(lengths[lengths < capacity].sum())
    min_windows = num_windows = max(-(-total // capacity), 1)
    max_windows = int(min_windows * (1 + max_padding))
    split_attempts = itertools.count(1)
    while True:
        partial = np.flatnonzero(parts.length < capacity)
        assignments = partition_by_differencing(parts.length[partial], num_windows)
        loads = np.bincount(assignments, parts.length[partial]).astype(np.int64)
        if (excess := int(loads.max(initial=0)) - capacity) <= 0:
            window = np.arange(len(parts.length))
            window[partial] = partial[assignments]
            return parts, window
        target_windows = num_windows + max(
            1, excess * num_windows // (2 * capacity), (num_windows - min_windows) // 8
        )
        num_windows = max(num_windows, min(target_windows, max_windows))
        if target_windows <= max_windows:
            continue
        if next(split_attempts) % _MAX_ATTEMPTS == 0:
            parts = unsplit_parts
            num_windows = num_windows + 1
        else:
            by_length = np.lexsort((-parts.length[partial], assignments))
            longest = by_length[find_run_starts(assignments[by_length])]
            longest = longest[loads[assignments[longest]] > capacity]
            parts = _split_excess(
                parts,
                partial[longest],
                loads[assignments[longest]] - total // num_windows,
            )


def pack(
    pieces: DataFrame,
    order: Sequence[ColumnLike] = ("doc_id",),
    capacity: int = 2048,
    group_sequences: int = 512,
    max_padding: float = MAX_PADDING,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, given its ``start``, ``length`` and ``ids``.

    Pieces are split further, one row per part, if keeping them whole would exceed the minimum sequence count by
    more than the fraction ``max_padding``; at 1 or above, splits are rare. Sequences are filled contiguously from
    offset 0. A sequence's id is the number of tokens preceding its first piece in ``order``, so ids follow the order
    but are not consecutive. Pieces are only packed together within groups of about ``group_sequences`` sequences.

    ``order`` may also reference columns of ``ranks``, a table with one row per ``doc_id``. Ties are broken by
    storage order. Existing ``sequence_id`` and ``offset`` columns are replaced and other columns are passed through.
    Empty input yields no sequences.
    """
    id_col = unique_column_name(pieces, "piece_no")
    placement_col = unique_column_name(pieces, "place")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    pieces = materialise(pieces, "pieces")
    keys = {f"key{i}": as_column(key) for i, key in enumerate([*order, "start"])}
    ranked = (
        pieces
        if ranks is None
        else skew_safe_lookup(pieces, with_merge_join_hint(ranks), ["doc_id"])
    )
    sizes = ranked.select(
        *[key.alias(name) for name, key in keys.items()],
        F.col(id_col).alias("piece"),
        "length",
    )
    totals = {
        "end": "length",
        "load": F.greatest("length", F.lit(int(capacity * _MIN_SHARE))),
    }
    piece_groups = running_sum(sizes, ascending(*keys, "piece"), totals).selectExpr(
        "piece",
        "length",
        "end - length AS before",
        f"load div {capacity * group_sequences} AS group",
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("before")
        piece, lengths, global_offsets = (
            group[name].to_numpy() for name in ("piece", "length", "before")
        )
        parts, window = fill_windows(lengths, capacity, max_padding)
        sequence, by_window = (global_offsets[parts.item] + parts.skip)[
            window
        ], window.argsort(kind="stable")
        item, skip, length, sequence = (
            column[by_window] for column in (*parts, sequence)
        )
        starts = find_run_starts(sequence)
        part_offsets = lengths_to_offsets(length)[:-1]
        offset = part_offsets - np.repeat(
            part_offsets[starts], np.diff(starts, append=len(item))
        )
        return pa.table(
            [piece[item], skip, length, sequence, offset], [id_col, *_PLACEMENT_COLUMNS]
        )

    schema = ", ".join(f"{name} bigint" for name in (id_col, *_PLACEMENT_COLUMNS))
    # Groups are small but CPU-intensive, so set the partition count explicitly to prevent AQE coalescing.
    groups = piece_groups.repartition(
        get_target_parallelism(pieces.sparkSession), "group"
    ).groupBy("group")
    placements = groups.applyInArrow(pack_group, schema).select(
        id_col, F.struct("*").alias(placement_col)
    )
    placement = F.col(placement_col)
    part_columns = {
        "start": F.col("start") + placement["skip"],
        "ids": F.col("ids").substr(
            (placement["skip"] * ID_BYTES + 1).cast("int"),
            (placement["length"] * ID_BYTES).cast("int"),
        ),
        **{name: placement[name] for name in ("length", "sequence_id", "offset")},
    }
    return (
        pieces.join(placements, id_col)
        .withColumns(part_columns)
        .drop(id_col, placement_col)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little") * capacity).substr(
        F.lit(1), pad_length * ID_BYTES
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
    )
