"""Parquet tables maintained by streaming jobs. Each batch reads and rewrites only the affected partitions.

Tables are partitioned by period or by a hash *bucket* of their key, and are rewritten using Spark's dynamic
partition overwrite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.runtime import (
    as_schema,
    run_concurrently,
    create_small_df,
    get_target_parallelism,
)
from tallyhouse.sinks.folders import contains, touch_file, glob_names, replace_table
from tallyhouse.sinks.periods import PeriodStore


@dataclass(frozen=True)
class StreamTable:
    """A Parquet table at ``path``, partitioned by a string ``column`` that must be included in ``schema``."""

    spark: SparkSession
    path: str
    schema: str
    column: str = "period"

    @property
    def _store(self) -> PeriodStore:
        return PeriodStore(self.spark, self.path, self.column)

    @property
    def _pending(self) -> str:
        return f"{self.path}-pending"

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is None."""
        if contains(self.spark, self.path, "*-since-*"):
            raise ValueError(
                f"{self.path} has the layout of version 0.2. Run the stream into a new folder."
            )
        if not contains(self.spark, self.path, f"{self.column}=*"):
            return create_small_df(self.spark, [], self.schema)
        df = self._store.read(self.schema).select(*as_schema(self.schema).names)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.column).isin(list(partitions)))
        )

    def _prepare(self, df: DataFrame, batch_id: int) -> None:
        replace_table(df.to(as_schema(self.schema)), self._pending)
        touch_file(self.spark, f"{self._pending}/_batch-{batch_id}")

    def _is_prepared(self, batch_id: int) -> bool:
        return contains(self.spark, self._pending, f"_batch-{batch_id}")

    def _overwrite(self, partitions: Sequence[str]) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._pending)
        self._store.replace_present(staged_df)
        existing_partitions = {
            name.partition("=")[2]
            for name in glob_names(self.spark, self.path, f"{self.column}=*")
        }
        if stale_partitions := existing_partitions.intersection(partitions).difference(
            get_affected_partitions(staged_df, self.column)
        ):
            for partition in get_affected_partitions(
                self.read(stale_partitions), self.column
            ):
                self._store.replace(partition, staged_df.limit(0))


def get_affected_partitions(
    df: DataFrame, partition_col: ColumnLike = "period"
) -> list[str]:
    """Collect the distinct partition values in ``df``. The result is bounded by the number of months or buckets."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def assign_bucket(key: str, num_buckets: int | None, *tables: StreamTable) -> Column:
    """Return an expression for the hash bucket of ``key``, such as ``3-of-200``.

    Existing tables keep their original bucket count. New tables use ``num_buckets``, which defaults to the number
    of tasks in a wide stage.
    """
    spark = tables[0].spark
    existing_counts = (
        name.rpartition("-")[2]
        for table in tables
        for name in glob_names(spark, table.path, "*=*-of-*")
    )
    bucket_count = int(
        next(existing_counts, num_buckets or get_target_parallelism(spark))
    )
    return F.concat(
        F.pmod(F.xxhash64(key), bucket_count).cast("string"),
        F.lit(f"-of-{bucket_count}"),
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, replacing rows that match on ``keys``."""
    return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
        updates_df.select(*existing_df.columns)
    )


def rewrite_partitions(
    tables: Sequence[StreamTable],
    partitions: Sequence[str],
    batch_id: int,
    update_fn: Callable[..., Sequence[DataFrame]],
) -> None:
    """Pass each table's rows in ``partitions`` to ``update_fn`` and overwrite them with its results, exactly once.

    All new data is first staged next to the tables. Some partitions may already be overwritten when a batch is
    replayed after a restart, so the staged data is written again rather than recomputed.
    """
    if not partitions:
        return
    spark = tables[0].spark
    if not all(table._is_prepared(batch_id) for table in tables):
        table_updates = zip(
            tables,
            update_fn(*[table.read(partitions) for table in tables]),
            strict=True,
        )
        run_concurrently(
            spark,
            [partial(table._prepare, df, batch_id) for table, df in table_updates],
        )
    run_concurrently(spark, [partial(table._overwrite, partitions) for table in tables])
