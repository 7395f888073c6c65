"""Distributed row numbers, ranks, running totals and exact splits for data too large to sort in one task.

A plain window sends each group to one task. Here the sort keys are first range-partitioned into contiguous
*blocks*. Each group is aggregated per block, the totals of its preceding blocks become the block's offset,
and the window then runs per group and block. A group of any size is spread over many tasks, and the rows
themselves are still shuffled only once.
"""

from __future__ import annotations

import json
import operator
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, array_literal, as_column
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.runtime import create_small_df, get_target_parallelism

# Using many blocks per task reduces skew. The cap limits the block metadata collected to the driver.
BLOCKS_PER_TASK = 32
MAX_BLOCKS = 65_536

# When ordering by a counter, each block spans 2^16 counter values.
COUNTER_BLOCK_BITS = 16

_MICROSECOND_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Order:
    """Ascending sort keys, unique within a group, and how to partition them into blocks.

    ``blocks`` takes the target number of blocks and returns a column that is non-decreasing in key order.
    If omitted, block boundaries are sampled from the data, which costs an extra pass over the keys.
    """

    keys: tuple[ColumnLike, ...]
    blocks: Callable[[int], Column] | None = None


def ascending(*keys: ColumnLike) -> Order:
    """Return an ascending ordering for keys whose distribution is unknown."""
    return Order(keys)


def by_counter(counter_column: str, *tie_breakers: ColumnLike) -> Order:
    """Return an ordering by a sequential per-group counter, whose fixed-width ranges give evenly sized blocks."""
    return Order(
        (counter_column, *tie_breakers),
        lambda _: F.shiftright(counter_column, COUNTER_BLOCK_BITS),
    )


def shuffled(*id_columns: str, seed: int) -> Order:
    """Return a deterministic pseudo-random ordering: by the MD5 digest of ``seed:id``, then by id.

    The result is independent of the input's row order and partitioning.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *id_columns))
    leading_bits = F.conv(F.substring(digest, 1, 6), 16, 10).cast("long")
    return Order(
        (digest, *id_columns),
        lambda num_blocks: F.shiftright(leading_bits * num_blocks, 24),
    )


def with_bucket_index(
    df: DataFrame, name: str, value: Column, bounds: Sequence
) -> DataFrame:
    """Add a bucket index: the number of ``bounds`` (sorted JSON values) less than or equal to ``value``.

    Uses a binary search with one projection per level so that it stays within whole-stage codegen.
    """
    search_df = df.withColumns({"_sought": value, "_node": F.lit(0)})
    value_type = search_df.schema["_sought"].dataType.simpleString()
    levels = {
        f"_level{bit}": array_literal(bounds[(1 << bit) - 1 :: 2 << bit], value_type)
        for bit in reversed(range(len(bounds).bit_length()))
    }
    search_df = search_df.withColumns(levels)
    for level in levels:
        search_df = search_df.withColumn(
            "_node", F.expr(f"2 * _node + if(get({level}, _node) <= _sought, 1, 0)")
        )
    # The explode blocks predicate pushdown, which would double the size of a filter on the result at every level.
    return search_df.withColumn(name, F.expr("explode(array(_node))")).drop(
        "_sought", "_node", *levels
    )


def _key_struct(keys: Sequence[ColumnLike]) -> Column:
    return F.struct(*[as_column(key).alias(f"k{i}") for i, key in enumerate(keys)])


def _with_blocks(df: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    num_blocks = (
        min(BLOCKS_PER_TASK * get_target_parallelism(df.sparkSession), MAX_BLOCKS) - 1
    )
    if order.blocks:
        return df.withColumn("_block", order.blocks(num_blocks))
    # Sorting by the group hash first keeps small groups in one block and splits large ones proportionally.
    keys = (F.xxhash64(*by), *order.keys) if by else order.keys
    key = _key_struct(keys)
    hashed_df = df.select(key.alias("key")).selectExpr("key.*", "xxhash64(key) AS draw")
    # Taking the min-hash key from each of a fixed number of buckets gives a uniform sample of known size in one pass.
    sample_exprs = ", ".join(f"min_by(k{i}, draw) AS k{i}" for i in range(len(keys)))
    sample_df = hashed_df.groupBy(F.expr(f"pmod(draw, {num_blocks})")).agg(
        F.expr(f"struct({sample_exprs}) AS key")
    )
    bounds = (
        sample_df.orderBy("key")
        .limit(num_blocks)
        .select(F.to_json("key", _MICROSECOND_JSON))
        .collect()
    )
    return with_bucket_index(
        df, "_block", key, [json.loads(bound) for (bound,) in bounds]
    )


def _compute_block_offsets(
    totals_df: DataFrame,
    by: Sequence[str],
    value_columns: Sequence[str],
    aggregate: Callable,
    combine: Callable,
) -> DataFrame:
    """Return the aggregate of the group's preceding blocks, for every block except the first in each group."""
    if by:
        preceding_window = (
            Window.partitionBy(*by)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = totals_df.withColumns(
            {name: aggregate(name).over(preceding_window) for name in value_columns}
        )
        return offsets.dropna(how="all", subset=list(value_columns))

    def merge_totals(acc: Sequence, totals: Sequence) -> list:
        return [
            b if a is None else a if b is None else combine(a, b)
            for a, b in zip(acc, totals)
        ]

    block_totals = _collect_block_totals(totals_df)
    offsets = zip(
        block_totals[1:], accumulate((row[1:] for row in block_totals), merge_totals)
    )
    return create_small_df(
        totals_df.sparkSession,
        [(row[0], *values) for row, values in offsets],
        totals_df.schema,
    )


def _collect_block_totals(totals_df: DataFrame) -> list:
    """Collect one row of totals per block of an ungrouped ordering, sorted by block."""
    block_totals = totals_df.orderBy("_block").limit(MAX_BLOCKS + 2).collect()
    if len(block_totals) > MAX_BLOCKS + 1:
        raise ValueError(
            f"The order has more than {MAX_BLOCKS} blocks; use ascending() to sample them."
        )
    return block_totals


def _running_aggregate(
    df: DataFrame,
    order: Order,
    values: Mapping[str, ColumnLike],
    by: Sequence[str],
    aggregate: Callable,
    combine: Callable,
) -> DataFrame:
    value_columns = list(values)
    sort_keys = {f"_key{i}": as_column(key) for i, key in enumerate(order.keys)}
    value_exprs = {name: as_column(value) for name, value in values.items()}
    rows_df = _with_blocks(df, order, by).withColumns(
        {**value_exprs, **sort_keys, "_real": F.lit(True)}
    )
    totals_df = rows_df.groupBy(*by, "_block").agg(
        *[aggregate(name).alias(name) for name in value_columns]
    )
    # Prepend each block's offset as a synthetic row to avoid a join.
    offsets_df = _compute_block_offsets(
        totals_df, by, value_columns, aggregate, combine
    ).withColumn("_real", F.lit(False))
    running_window = (
        Window.partitionBy("_block", *by)
        .orderBy("_real", *sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Without the explicit repartition, rows that are already partitioned by group would stay that way.
    return (
        rows_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartition("_block", *by)
        .withColumns(
            {name: aggregate(name).over(running_window) for name in value_columns}
        )
        .filter("_real")
        .drop("_block", "_real", *sort_keys)
    )


def running_sum(
    df: DataFrame,
    order: Order,
    values: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
    null_on_overflow: bool = False,
) -> DataFrame:
    """Add a per-group cumulative sum column for each entry in ``values``, including the current row.

    Overflow raises an error unless ``null_on_overflow`` is set, in which case sums after an overflow are undefined.
    """
    return _running_aggregate(
        df, order, values, by, F.try_sum if null_on_overflow else F.sum, operator.add
    )


def running_max(
    df: DataFrame,
    order: Order,
    values: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative maximum column for each entry in ``values``, including the current row."""
    return _running_aggregate(df, order, values, by, F.max, max)


def number_rows(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    start: int = 0,
    name: str = "row_no",
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``."""
    return running_sum(df, order, {name: F.lit(1)}, by).withColumn(
        name, F.col(name) + (start - 1)
    )


def slice_rows(df: DataFrame, order: Order, start: int, stop: int) -> DataFrame:
    """Return the rows at positions ``start`` to ``stop - 1``, with the position in ``row_no``."""
    return number_rows(df, order).filter(F.col("row_no").between(start, stop - 1))


def rank_latest_first(
    df: DataFrame, ts_column: str, by: Sequence[str], name: str
) -> DataFrame:
    """Rank each group's rows by a non-null timestamp, descending. Ties share a rank.

    Ranks are computed over distinct timestamps, so even a heavily skewed timestamp is ranked as a single row.
    The input is scanned several times, so materialise it if it is expensive to compute.
    """
    microseconds = (F.lit("1970-01-01").cast("timestamp_ntz") - F.col(ts_column)).cast(
        "decimal(18,6)"
    ) * 1_000_000
    counts_df = df.groupBy(*by, ts_column).agg(F.count("*").alias("_ties"))
    cumulative_df = running_sum(
        counts_df, ascending(microseconds.cast("long")), {name: "_ties"}, by
    )
    ranks_df = cumulative_df.withColumn(name, F.col(name) - F.col("_ties") + 1).drop(
        "_ties"
    )
    return join_group_summary(df, ranks_df, [*by, ts_column])


def part_number(
    df: DataFrame, order: Order, get_split_points: Callable[[int], Sequence[int]]
) -> Column:
    """Return an expression for each row's zero-based part index when the ordering is split at exact positions.

    ``get_split_points`` takes the row count and returns the zero-based start position of each part after the
    first. Per-block counts locate the block containing each split point, and only those blocks' keys are sorted.
    The expression only compares against the resulting boundary keys, so the rows themselves are never shuffled.
    """
    key = _key_struct(order.keys)
    keys_df = _with_blocks(df, order, ()).select("_block", key.alias("key"))
    block_counts = _collect_block_totals(keys_df.groupBy("_block").count())
    offsets = [0, *accumulate(count for _, count in block_counts)]
    boundaries = []
    for position in get_split_points(offsets[-1]):
        if position < offsets[-1]:
            index = bisect_right(offsets, position) - 1
            boundaries.append((block_counts[index][0], position - offsets[index] + 1))
    if not boundaries:
        return F.lit(0)
    candidates_df = (
        keys_df.filter(F.col("_block").isin([block for block, _ in boundaries]))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("_block").orderBy("key"))
        )
        .filter(F.col("place").isin([position for _, position in boundaries]))
        .select("_block", "place", F.to_json("key", _MICROSECOND_JSON))
    )
    keys_by_position = {
        (block, position): bound for block, position, bound in candidates_df.collect()
    }
    key_type = keys_df.schema["key"].dataType.simpleString()
    conditions = [
        key >= F.from_json(F.lit(keys_by_position[boundary]), key_type)
        for boundary in boundaries
    ]
    return reduce(operator.add, [condition.cast("int") for condition in conditions])
