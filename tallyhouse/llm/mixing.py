"""Interleave sources according to target weights, using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks. Each block gets a release time and a deadline from the
source's weight, and ``pfair.build_schedule`` assigns every slot to the released block with the earliest deadline.
After any number of slots, every source is less than one block from its target share. Weights are never rounded.
All blocks have the same size, measured in documents or another unit such as tokens, and weights apply to that unit.

With integer quotas as weights, the schedule repeats after ``sum(quotas)`` slots. At most one period is
computed; a block's slot is then derived from its index with a join and a multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.llm.pfair import SEGMENT_SLOTS, build_schedule
from tallyhouse.llm.tables import with_merge_join_hint
from tallyhouse.operators.ordering import running_sum, shuffled
from tallyhouse.runtime import materialise, create_small_df

# Limits the per-source tables that are collected or broadcast, which have one row per source.
MAX_SOURCES = 1_000_000


def capped_weights(sizes: Mapping[str, int], max_share: float) -> dict[str, int]:
    """Return source sizes as weights, capped at ``max_share`` of the total or an equal share, whichever is larger."""
    cap = math.ceil(sum(sizes.values()) * max(max_share, 1 / max(len(sizes), 1)))
    return {source: min(size, cap) for source, size in sizes.items()}


def integer_quotas(weights: Mapping[str, float]) -> dict[str, int]:
    """Return each source's slots per period: the smallest integers exactly proportional to the positive weights."""
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *[(weight / total).denominator for weight in exact_weights.values()]
    )
    return {
        source: weight * period // total for source, weight in exact_weights.items()
    }


def _count_blocks_by_source(
    doc_sizes: DataFrame, block_documents: int
) -> tuple[int, dict[str, int]]:
    """Return the size of a block of ``block_documents`` average documents, and the block count per source."""
    totals = (
        doc_sizes.groupBy("name")
        .agg(F.count("*"), F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    avg_size = (
        sum(size for *_, size in totals) // sum(count for _, count, _ in totals)
        if totals
        else 1
    )
    block_size = block_documents * avg_size
    return block_size, {name: -(-size // block_size) for name, _, size in totals}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_documents: int = 4,
    max_share: float = 0.1,
    seed: int = 0,
    segment_slots: int = SEGMENT_SLOTS,
    size: ColumnLike | None = None,
) -> DataFrame:
    """Assign each document a slot in a weighted mixture of the sources.

    ``weights`` need not sum to 1, and weights for absent sources are ignored. The default is ``capped_weights``,
    which downweights a dominant source and uses the others in full, however small they are.

    The result has a row per input row: ``doc_id``, ``source``, its ``weight``, the document's ``block``,
    that block's ``release``, ``deadline`` and ``slot``, and ``in_mixture``. The mixture ends at the first
    slot whose source is exhausted. Later documents keep their slots, with gaps between them. A source with a zero
    or missing weight gets no slots, and a period longer than the corpus is truncated to the corpus's length.

    Weights apply to document counts, unless ``size`` gives each document an integer size such as its token count.
    Each source is then split by cumulative size into blocks as large as ``block_documents`` average documents. A
    document belongs to the block in which it starts, so a long one leaves the slots of its remaining blocks empty,
    and a source can exceed its share by the remainder of one document. A size that is null or below 1 counts as 1.

    A null source is treated as the empty string. Duplicate rows and rows with a null id count like any
    other. Texts and other columns are not read, and an empty table gives an empty result.
    """
    if block_documents < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "A block needs at least one document, and weights must be finite and not negative."
        )
    spark = documents.sparkSession
    source_name = F.coalesce(F.make_valid_utf8("source"), F.lit(""))
    size_expr = (
        F.lit(1) if size is None else F.greatest(as_column(size).cast("long"), F.lit(1))
    )
    doc_sizes = documents.select(
        "doc_id", "source", source_name.alias("name"), size_expr.alias("size")
    )
    block_size, block_counts = _count_blocks_by_source(doc_sizes, block_documents)
    target_weights = (
        capped_weights(block_counts, max_share)
        if weights is None
        else {k or "": v for k, v in weights.items()}
    )
    quotas = integer_quotas(
        {
            name: weight
            for name, weight in target_weights.items()
            if name in block_counts
        }
    )
    period = sum(quotas.values())
    # At least one source is exhausted by the slot after the corpus's last block.
    num_slots = min(period, sum(block_counts.values()) + 1)
    schedule = materialise(
        build_schedule(spark, quotas, num_slots, segment_slots), "turns"
    ).withColumnRenamed("block", "turn")
    shares = [
        (
            name,
            quota / period,
            quota if num_slots == period else num_slots,
            block_counts[name],
        )
        for name, quota in quotas.items()
    ]
    shares = F.broadcast(
        create_small_df(
            spark, shares, "name string, weight double, per_lap bigint, blocks bigint"
        )
    )

    exhausted_slots = schedule.join(shares, "name").filter("turn = blocks % per_lap")
    end_slot = (
        exhausted_slots.selectExpr(
            f"min(blocks div per_lap * {num_slots} + slot)"
        ).first()[0]
        or 0
    )
    time_exprs = [
        f"block div per_lap * {num_slots} + {column} AS {column}"
        for column in ("release", "deadline", "slot")
    ]
    order = shuffled("doc_id", seed=seed)
    return (
        running_sum(
            doc_sizes,
            replace(order, keys=(*order.keys, "size")),
            {"reached": "size"},
            by=["name"],
        )
        .join(shares, "name", "left")
        .withColumn("block", F.expr(f"(reached - size) div {block_size}"))
        .withColumn("turn", F.coalesce(F.col("block") % F.col("per_lap"), "block"))
        .join(
            (
                F.broadcast(schedule)
                if num_slots <= segment_slots
                else with_merge_join_hint(schedule)
            ),
            ["name", "turn"],
            "left",
        )
        .selectExpr(
            "doc_id", "source", "coalesce(weight, 0) AS weight", "block", *time_exprs
        )
        .withColumn("in_mixture", F.coalesce(F.col("slot") < end_slot, F.lit(False)))
    )
