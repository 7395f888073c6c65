"""Compute an exact proportionate-fair (Pfair) schedule of source blocks, in parallel and for any length.

For a source with weight ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. No deadline is missed,
so after any number of slots every source is less than one block from its target share.

Slots are partitioned into segments, each depending only on the blocks pending at its start. The queue length at a
slot is determined by the releases alone, and the blocks left pending always have the latest deadlines. One pass
therefore computes the minimum queue length since each open block's release (the ``room`` column), from which every
segment reconstructs its initial queue.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import get_target_parallelism

# A segment has SEGMENT_SLOTS slots, or _SLOTS_PER_SOURCE per source if that is more. Neither affects the result.
SEGMENT_SLOTS = 1 << 15
_SLOTS_PER_SOURCE = 2

_LAST_SLOT = 2**63 - 1


def _block_window(block: int, quota: int, period: int) -> tuple[int, int]:
    """Return a block's release slot and deadline."""
    return block * period // quota, -(-(block + 1) * period // quota)


def _released_blocks(quota: int, period: int, start: int, stop: int) -> range:
    """Return the blocks a source releases in slots ``[start, stop)``."""
    return range(-(-start * quota // period), -(-stop * quota // period))


def earliest_deadline_first(
    quotas: Mapping[str, int],
    start: int = 0,
    stop: int | None = None,
    pending: Iterable[tuple[str, int]] = (),
) -> Iterator[tuple[str, int]]:
    """Yield the source and block number for each slot of a period, or of a range starting with ``pending`` blocks.

    Deadline ties are broken by source name.
    """
    period = sum(quotas.values())
    stop = period if stop is None else stop
    released = [
        (source, block)
        for source, quota in quotas.items()
        for block in _released_blocks(quota, period, start, stop)
    ]
    released_at, ready = defaultdict(list), []
    for source, block in [*pending, *released]:
        release, deadline = _block_window(block, quotas[source], period)
        released_at[max(release, start)].append((deadline, source, block))
    for slot in range(start, stop):
        for entry in released_at.pop(slot, ()):
            heapq.heappush(ready, entry)
        yield heapq.heappop(ready)[1:]


def open_blocks(
    quotas: Mapping[str, int], start: int, stop: int
) -> Iterator[tuple[str, int, int]]:
    """Yield (source, block, minimum queue length) for each block released before ``stop`` and due after it.

    The minimum is taken from the block's release or ``start``, whichever is later.
    """
    period = sum(quotas.values())
    released = [
        (quota, _released_blocks(quota, period, start, stop))
        for quota in quotas.values()
    ]
    release_offsets = np.fromiter(
        (
            block * period // quota - start
            for quota, blocks in released
            for block in blocks
        ),
        np.int64,
    )
    initial_backlog = sum(blocks.start for _, blocks in released) - start
    queue_lengths = initial_backlog + np.cumsum(
        np.bincount(release_offsets, minlength=stop - start) - 1
    )
    suffix_min = np.minimum.accumulate(queue_lengths[::-1])[::-1]
    for source, quota in quotas.items():
        block, is_open = divmod(stop * quota, period)
        if is_open:
            yield source, block, int(
                suffix_min[max(block * period // quota - start, 0)]
            )


def pending_blocks(
    quotas: Mapping[str, int], candidates: Iterable[tuple[str, int, int]]
) -> list[tuple[str, int]]:
    """Return the blocks still unscheduled at a slot, given its open blocks and their minimum queue lengths."""
    period, queue = sum(quotas.values()), []
    entries = [
        (*_block_window(block, quotas[source], period), source, block, queue_limit)
        for source, block, queue_limit in candidates
    ]
    for _, deadline, source, block, queue_limit in sorted(entries):
        heapq.heappush(queue, (deadline, source, block))
        if len(queue) > queue_limit:
            heapq.heappop(queue)
    return [entry[1:] for entry in queue]


def build_schedule(
    spark: SparkSession,
    quotas: Mapping[str, int],
    num_slots: int,
    segment_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Schedule the first ``num_slots`` slots as rows of ``slot``, source ``name``, ``block``, release and deadline.

    ``quotas`` are the source weights as positive integers of any size. They are the only data broadcast.
    """
    segment_length = max(segment_slots, _SLOTS_PER_SOURCE * len(quotas))
    num_segments = -(-num_slots // segment_length)
    num_partitions = max(min(num_segments, get_target_parallelism(spark)), 1)
    broadcast_quotas = spark.sparkContext.broadcast(dict(quotas))

    def find_open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "start": pa.int64(),
                "name": pa.string(),
                "block": pa.int64(),
                "room": pa.int64(),
            }
        )
        for batch in batches:
            for start in batch["id"].to_pylist():
                # A placeholder row of nulls retains the segment even if no block is open at its start.
                rows = [
                    (None, None, None),
                    *open_blocks(
                        broadcast_quotas.value, max(start - segment_length, 0), start
                    ),
                ]
                yield pa.record_batch(
                    [[start] * len(rows), *map(list, zip(*rows))], schema=schema
                )

    def schedule_segment(segment: pa.Table) -> pa.Table:
        quotas = broadcast_quotas.value
        start = segment["start"][0].as_py()
        period = sum(quotas.values())
        stop = min(start + segment_length, num_slots)
        pending = pending_blocks(
            quotas,
            zip(
                *segment.select(["name", "block", "room"])
                .drop_null()
                .to_pydict()
                .values()
            ),
        )
        names, blocks = zip(*earliest_deadline_first(quotas, start, stop, pending))
        releases, deadlines = zip(
            *[
                _block_window(block, quotas[name], period)
                for name, block in zip(names, blocks)
            ]
        )
        return pa.table(
            {
                "slot": np.arange(start, stop),
                "name": names,
                "block": blocks,
                "release": releases,
                "deadline": [min(deadline, _LAST_SLOT) for deadline in deadlines],
            }
        )

    return (
        spark.range(0, num_slots, segment_length, num_partitions)
        .mapInArrow(
            find_open_blocks, "start bigint, name string, block bigint, room bigint"
        )
        .withColumn(
            "room",
            F.min("room").over(Window.partitionBy("name", "block").orderBy("start")),
        )
        .repartition(num_partitions, "start")
        .groupBy("start")
        .applyInArrow(
            schedule_segment,
            "slot bigint, name string, block bigint, release bigint, deadline bigint",
        )
    )
