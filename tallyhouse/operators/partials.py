"""Tree aggregation of a DataFrame into model-sized NumPy results, such as a scatter matrix or averaged weights."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Partial = tuple

# Memory budget for the partial results that a single task or the driver receives at once.
MERGE_BYTES = 256 << 20

# Driver traffic accumulates in iterative jobs, so their results are merged on the executors when above this size.
REPEATED_BYTES = 1 << 20

_PARTIAL_SCHEMA = "key bigint, part bigint, payload binary"


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def add_up(left: Partial, right: Partial) -> Partial:
    """Merge two partial results by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right))


def _serialise_partial(key: int, part_id: int, partial: Partial) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [key], "part": [part_id], "payload": [pickle.dumps(tuple(partial))]}
    )


def _merge_partials(
    table: pa.Table, merge: Callable[[Partial, Partial], Partial]
) -> dict[int, Partial]:
    """Merge partial results by key, in part order so that floating-point results are deterministic."""
    indices_by_key: dict[int, list[int]] = {}
    for index in np.argsort(table["part"].to_numpy(), kind="stable").tolist():
        indices_by_key.setdefault(table["key"][index].as_py(), []).append(index)
    return {
        key: reduce(
            merge,
            (pickle.loads(table["payload"][index].as_buffer()) for index in indices),
        )
        for key, indices in indices_by_key.items()
    }


def reduce_parts(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, int, Partial]]],
    merge: Callable[[Partial, Partial], Partial],
    num_parts: int,
    bytes_per_part: int,
    bytes_per_key: int | None = None,
    repeated: bool = False,
) -> dict[int, Partial]:
    """Tree-reduce by key the ``(key, part_id, arrays)`` tuples from ``summarise``, where ``part_id < num_parts``.

    The fan-in is derived from the size of one key's result, so tree depth grows with the number of parts while
    memory per step stays bounded. Executors merge until the results for all keys are small enough to collect, or
    one part remains. Set ``repeated`` for a reduction that runs many times, to merge further before collecting.
    """

    def summarise_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, part_id, partial in summarise(
            batch for batch in batches if batch.num_rows
        ):
            yield _serialise_partial(key, part_id, partial)

    def merge_branch(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        key, part_id = (value.as_py() for value in group_key)
        return pa.Table.from_batches(
            [_serialise_partial(key, part_id, _merge_partials(table, merge)[key])]
        )

    partials_df = df.mapInArrow(summarise_task, _PARTIAL_SCHEMA)
    fan_in = max(2, MERGE_BYTES // (bytes_per_key or bytes_per_part or 1))
    max_collect_bytes = min(MERGE_BYTES, REPEATED_BYTES) if repeated else MERGE_BYTES
    while num_parts > 1 and num_parts * bytes_per_part > max_collect_bytes:
        branches = partials_df.withColumn(
            "branch", F.expr(f"part div {fan_in}")
        ).groupBy("key", "branch")
        partials_df = branches.applyInArrow(merge_branch, _PARTIAL_SCHEMA)
        num_parts = math.ceil(num_parts / fan_in)
    return _merge_partials(partials_df.toArrow(), merge)


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, Partial]]],
    merge: Callable[[Partial, Partial], Partial],
    num_tasks: int,
    bytes_per_task: int,
    repeated: bool = False,
) -> dict[int, Partial]:
    """Summarise each of at most ``num_tasks`` partitions into keyed tuples of arrays, then merge them by key."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, Partial]]:
        return (
            (key, TaskContext.get().partitionId(), partial)
            for key, partial in summarise(batches)
        )

    return reduce_parts(
        df, summarise_partition, merge, num_tasks, bytes_per_task, repeated=repeated
    )
