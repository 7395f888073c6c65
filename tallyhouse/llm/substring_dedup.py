"""Exact substring deduplication: remove all long repeated byte strings using a sharded suffix array.

Two suffixes match only if their first ``window`` bytes are equal, so no global sort is needed. Each suffix is
sharded by its *anchor* (minimizer): the fixed-length substring with the lowest hash within those bytes. Equal
windows have equal anchors, so they always share a shard. Consecutive suffixes usually share an anchor and are
shuffled together as one *passage*. A shard with a single anchor occurrence needs no sorting.

Identical passages are counted before the shuffle, and each shard's distinct passages are sorted by
``suffix_array``. Adjacent suffixes with a common prefix of at least ``window`` bytes form an interval, which is
a repeat if it represents more than one occurrence. A shard that is too large to sort at once is split
recursively using longer anchors, until the anchor is the entire window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    TextChunks,
    list_lengths,
    lengths_to_offsets,
    one_by_one,
    positions_in_runs,
    find_run_starts,
    chunk_texts,
    rebatch_by_key,
)
from tallyhouse.llm.spans import merge_spans
from tallyhouse.llm.suffix_array import common_prefix_lengths, suffix_array
from tallyhouse.llm.tables import with_merge_join_hint, unique_column_name
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, release_materialised, scratch_tables

# A shard is split when its distinct passages exceed this many bytes in total.
MAX_SHARD_BYTES = 1 << 15

_CHUNK_BYTES = 1 << 15
_MAX_RUN_LENGTH = 1024
_PASSAGES_PER_BATCH = 256

# Composite key of a text: the id and content hash of a document, or two independent hashes of a passage.
_KEY_COLUMNS = ["high", "low"]
_KEY_SCHEMA = "high bigint, low bigint"


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Multiply by the 64-bit golden ratio constant, then XOR the high 32 bits into the low 32 bits."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(32)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    return _mix_bits(
        _widen_windows(
            words, word_size, length, lambda left, right: _mix_bits(left) + right
        )
    )


def _find_passages(
    chunks: TextChunks, window: int, anchor: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Find runs of windows sharing an anchor, and return each run's row, start, length, shard and anchor count."""
    hashes = _substring_hashes(b"".join(chunks.parts), anchor)
    # Pack the position into the low bits so the minimum hash carries its offset and ties resolve to the leftmost.
    position_mask = np.uint64(2 ** (2 * _CHUNK_BYTES + window).bit_length() - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(packed, 1, window - anchor + 1, np.minimum)

    chunk_starts = lengths_to_offsets(chunks.lengths)[:-1]
    limits = chunk_starts + chunks.lengths - window + 1
    boundaries = np.unique(
        np.concatenate([find_run_starts(minimizers), chunk_starts, limits])
    )
    chunk_idx = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
    in_chunk = boundaries[:-1] < limits[chunk_idx]
    first = boundaries[:-1][in_chunk]
    stop = boundaries[1:][in_chunk]
    chunk_idx = chunk_idx[in_chunk]
    shard = hashes[minimizers[first] & position_mask].view(np.int64)
    start = first - chunk_starts[chunk_idx] + chunks.offsets[chunk_idx]

    # Periodic text repeats the same anchor every few bytes, so merge those runs into one passage.
    run_starts = find_run_starts(
        chunk_idx, shard, start // (_MAX_RUN_LENGTH if anchor < window else 1)
    )
    anchor_counts = np.diff(run_starts, append=len(chunk_idx))
    length = stop[run_starts + anchor_counts - 1] - first[run_starts] + window - 1
    return chunks.rows[chunk_idx[run_starts]], {
        "start": start[run_starts],
        "length": length,
        "shard": shard[run_starts],
        "anchors": anchor_counts,
    }


def _locate_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_groups = chunk_texts(one_by_one(batch["text"]), _CHUNK_BYTES, window - 1)
        if passages := [
            _find_passages(chunks, window, anchor) for chunks in chunk_groups
        ]:
            rows, locations = zip(*passages)
            keys = {
                name: batch[name].take(np.concatenate(rows))
                for name in (*_KEY_COLUMNS, "copies")
            }
            yield pa.record_batch(
                keys
                | {
                    name: np.concatenate([loc[name] for loc in locations])
                    for name in locations[0]
                }
            )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(_PASSAGES_PER_BATCH):
            texts, locations = batch["text"].to_pylist(), batch["wanted"].flatten()
            rows = np.repeat(np.arange(len(batch)), list_lengths(batch["wanted"]))
            start = locations.field("start").to_numpy()
            length = locations.field("length").to_numpy()
            slices = zip(rows.tolist(), start.tolist(), (start + length).tolist())
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in (*_KEY_COLUMNS, "copies")
                    },
                    "origin": start,
                    "shard": locations.field("shard"),
                    "text": pa.array(
                        [texts[row][begin:end] for row, begin, end in slices],
                        pa.binary(),
                    ),
                }
            )


def _shared_passages(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Extract passages for shards with multiple anchor occurrences, identified before any text is shuffled."""
    locate = partial(_locate_passages, window=window, anchor=anchor)
    locations = texts.mapInArrow(
        locate,
        f"{_KEY_SCHEMA}, copies long, start long, length long, shard long, anchors long",
    )
    locations = materialise(locations, "passage-places")
    shared_shards = (
        locations.groupBy("shard")
        .agg(F.expr("sum(anchors * copies) AS in_shard"))
        .filter("in_shard > 1")
    )
    candidates = (
        skew_safe_lookup(locations, shared_shards, ["shard"], "left_semi")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length", "shard"))).alias(
                "wanted"
            )
        )
    )
    schema = f"{_KEY_SCHEMA}, copies long, origin long, shard long, text binary"
    passage_key = {
        f"passage_{name}": F.xxhash64(F.lit(name), "text") for name in _KEY_COLUMNS
    }
    passages = materialise(
        texts.join(candidates, _KEY_COLUMNS)
        .mapInArrow(_extract_passages, schema)
        .withColumns(passage_key),
        "passages",
    )
    release_materialised(locations)
    return passages


def _sort_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shards in rebatch_by_key(batches, "shard", _PASSAGES_PER_BATCH):
        passages = shards["text"].to_pylist()
        text = np.frombuffer(b"".join(passages), np.uint8)
        lengths = np.array([len(passage) for passage in passages])
        passage_idx = np.repeat(np.arange(len(lengths)), lengths)
        offset = positions_in_runs(lengths)
        order = suffix_array(text, window)
        order = order[(offset + window <= lengths[passage_idx])[order]]
        interval_ids = lengths_to_offsets(
            common_prefix_lengths(text, order, window) < window
        )
        occurrences = np.bincount(
            interval_ids, shards["copies"].to_numpy()[passage_idx[order]]
        )

        starts = np.sort(order[occurrences[interval_ids] > 1])
        run_starts = find_run_starts(
            passage_idx[starts], starts - np.arange(len(starts))
        )
        start = offset[starts[run_starts]]
        stop = start + np.diff(run_starts, append=len(starts)) + window - 1
        yield shards.select(_KEY_COLUMNS).take(
            passage_idx[starts[run_starts]]
        ).append_column("start", start).append_column("stop", stop)


def _repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], max_shard_bytes: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows, counting each text ``copies`` times."""
    passages = _shared_passages(texts, window, anchor_lengths[0])
    passage_key = [f"passage_{name}" for name in _KEY_COLUMNS]
    distinct = passages.groupBy(*passage_key, "shard").agg(
        F.sum("copies"), F.any_value("text")
    )
    distinct = distinct.toDF(*_KEY_COLUMNS, "shard", "copies", "text").withColumn(
        "size", F.length("text")
    )
    distinct = materialise(distinct, "distinct-passages")
    oversized = (
        distinct.groupBy("shard")
        .agg(F.sum("size").alias("total"))
        .filter(F.col("total") > max_shard_bytes)
    )
    oversized = materialise(oversized, "crowded-shards")

    def find_shard_repeats(df: DataFrame) -> DataFrame:
        by_shard = df.repartition("shard").sortWithinPartitions("shard")
        return by_shard.mapInArrow(
            partial(_sort_shards, window=window),
            f"{_KEY_SCHEMA}, start long, stop long",
        )

    if len(anchor_lengths) == 1 or oversized.isEmpty():
        passage_spans = find_shard_repeats(distinct)
    else:
        small, large = (
            skew_safe_lookup(distinct, oversized, ["shard"], how)
            for how in ("left_anti", "left_semi")
        )
        large = materialise(
            large.select(*_KEY_COLUMNS, "copies", "text"), "crowded-passages"
        )
        large_shard_spans = _repeated_spans(
            large, window, anchor_lengths[1:], max_shard_bytes
        )
        passage_spans = find_shard_repeats(small).union(
            large_shard_spans.select(*_KEY_COLUMNS, F.inline("spans"))
        )
    matches = skew_safe_lookup(
        passages,
        passage_spans.toDF(*passage_key, "start", "stop"),
        passage_key,
        "inner",
    )
    return merge_spans(
        matches.selectExpr(
            *_KEY_COLUMNS, "origin + start AS start", "origin + stop AS stop"
        ),
        _KEY_COLUMNS,
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    def drop_spans(text: bytes, span_starts: list[int], span_stops: list[int]) -> bytes:
        return b"".join(
            text[begin:end]
            for begin, end in zip([0, *span_stops], [*span_starts, None])
        )

    rows = zip(*map(one_by_one, (texts, starts, stops)))
    return pa.array(
        [text and drop_spans(text, *spans) for text, *spans in rows], pa.binary()
    )


def remove_repeated_substrings(
    documents: DataFrame, window: int = 200, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Matches are found in the original input and never span document boundaries. All occurrences are removed,
    including overlapping ones. Every row is returned with ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` (``start`` inclusive, ``stop`` exclusive) and the remaining bytes as ``kept``. ``text`` is
    decoded from those bytes, with U+FFFD replacing any partially removed character.

    Other columns pass through, but existing columns with these names are overwritten. A null text stays null
    and counts as empty. Each row counts as an occurrence regardless of its id, so duplicate rows match each
    other. Empty input produces empty output. Text length is limited only by what fits in one task.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte.")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    join_key = {
        unique_column_name(documents, "owner"): F.coalesce(
            F.col("doc_id").cast("long"), F.lit(0)
        ),
        unique_column_name(documents, "version"): F.xxhash64(text_bytes),
    }
    with scratch_tables(documents.sparkSession) as retain:
        texts = documents.select(
            *join_key.values(), F.lit(1).cast("long"), text_bytes
        ).toDF(*_KEY_COLUMNS, "copies", "text")
        anchor_lengths = (max(window // 4, 1), window - window // 8, window)
        repeats = retain(
            materialise(
                _repeated_spans(texts, window, anchor_lengths, max_shard_bytes),
                "repeated-substrings",
            )
        )

    spans_column = unique_column_name(documents, "spans")
    # Only send texts that contain repeats to the Python UDF.
    udf_input = F.when(F.col(spans_column).isNotNull(), text_bytes)
    kept_bytes = F.col("kept")
    cleaned = F.arrow_udf(_remove_spans, "binary")(
        udf_input, F.col(spans_column)["start"], F.col(spans_column)["stop"]
    )
    output_columns = {
        "text": F.when(
            F.col("text").isNotNull(), F.make_valid_utf8(kept_bytes.cast("string"))
        ),
        "n_bytes": F.length(text_bytes).cast("long"),
        "n_removed": (F.length(text_bytes) - F.length(kept_bytes)).cast("long"),
        "removed_spans": F.coalesce(spans_column, F.array()),
    }
    return (
        documents.withColumns(join_key)
        .join(
            with_merge_join_hint(repeats.toDF(*join_key, spans_column)),
            list(join_key),
            "left",
        )
        .withColumn("kept", F.coalesce(cleaned, text_bytes))
        .withColumns(output_columns)
        .drop(*join_key, spans_column)
    )
