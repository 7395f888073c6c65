"""Tables of NumPy blocks, for models and solver states that are too large to collect or broadcast.

A row has a ``key``, a ``part`` and a pickled ``payload``. Such tables last only as long as the application.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialise

Block = tuple[int, int, Any]
Parts = Iterator[tuple[int, Any]]

BLOCK_SCHEMA = "key bigint, part bigint, payload binary"

_BATCH_BYTES = 2 << 20

# A row may take megabytes and hardly compresses, so readers and writers must hold only a few at a time.
LARGE_ROWS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def deserialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """The blocks in Arrow batches, one by one."""
    for batch in batches:
        for key, part, payload in zip(
            batch["key"].to_pylist(), batch["part"].to_pylist(), batch["payload"]
        ):
            yield key, part, pickle.loads(payload.as_buffer())


def serialise_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """The blocks as Arrow batches of a few megabytes. A named tuple arrives as a plain one."""
    rows, size = [], 0
    for key, part, content in blocks:
        content = tuple(content) if isinstance(content, tuple) else content
        rows.append(
            {
                "key": int(key),
                "part": int(part),
                "payload": pickle.dumps(content, pickle.HIGHEST_PROTOCOL),
            }
        )
        size += len(rows[-1]["payload"])
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def map_blocks(
    blocks: DataFrame, work: Callable[[int, int, Any], Iterable[Block]]
) -> DataFrame:
    """The blocks that ``work`` makes of each block."""
    return blocks.mapInArrow(
        lambda own: serialise_blocks(
            new for old in deserialise_blocks(own) for new in work(*old)
        ),
        BLOCK_SCHEMA,
    )


def map_blocks_by_key(
    blocks: DataFrame, work: Callable[[int, Parts], Iterable[Block]], tasks: int
) -> DataFrame:
    """The blocks that ``work`` makes of each key's parts, which stream past it in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(deserialise_blocks(batches), itemgetter(0))
        return serialise_blocks(
            new for key, own in groups for new in work(key, map(itemgetter(1, 2), own))
        )

    dealt = blocks.repartitionById(tasks, F.pmod("key", F.lit(tasks)).cast("int"))
    return dealt.sortWithinPartitions("key", "part").mapInArrow(run, BLOCK_SCHEMA)


def replicate_blocks(
    blocks: DataFrame, first_key: str, count: int, step: int = 1
) -> DataFrame:
    """Every block under ``count`` keys, ``step`` apart, the first of which an SQL expression gives."""
    first = F.expr(first_key)
    return blocks.withColumn(
        "key", F.explode(F.sequence(first, first + (count - 1) * step, F.lit(step)))
    )


def materialise_blocks(blocks: DataFrame, name: str) -> DataFrame:
    """``materialise`` for blocks."""
    return materialise(blocks, name, options=LARGE_ROWS)


def collect_blocks(blocks: DataFrame) -> list[Block]:
    """A few small blocks, in order."""
    return [
        (key, part, pickle.loads(payload))
        for key, part, payload in sorted(blocks.collect())
    ]
