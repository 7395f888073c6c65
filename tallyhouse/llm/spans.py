"""Text spans, represented as structs with an inclusive ``start`` and an exclusive ``stop``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_spans(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per key with a sorted ``spans`` array.

    ``df`` must contain ``key_columns``, ``start`` and ``stop``. No span may be strictly contained in another.
    """
    grouped = df.groupBy(*key_columns).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    )
    first_spans = "filter(spans, (span, at) -> (get(spans, at - 1).stop >= span.start) IS NOT TRUE)"
    last_spans = "filter(spans, (span, at) -> (get(spans, at + 1).start <= span.stop) IS NOT TRUE)"
    merged_spans = f"zip_with({first_spans}, {last_spans}, (a, b) -> named_struct('start', a.start, 'stop', b.stop))"
    return grouped.withColumn("spans", F.expr(merged_spans))
