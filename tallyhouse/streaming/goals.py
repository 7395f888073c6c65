"""Streaming jobs that maintain the KPI update record and the current goals table from incoming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import year_month
from tallyhouse.operators.rows import keep_first
from tallyhouse.reports.people import kpi_roster
from tallyhouse.runtime import cached, run_concurrently
from tallyhouse.sinks.folders import replace_table
from tallyhouse.sources.envelopes import parse_envelopes
from tallyhouse.sources.landed import accepted, filter_by_feed, filter_rejected
from tallyhouse.streaming.batches import start_batch_query, start_stateful_batch_query
from tallyhouse.streaming.stores import (
    StreamTable,
    assign_bucket,
    rewrite_partitions,
    get_affected_partitions,
    upsert_rows,
)

UPDATE_RECORD_SCHEMA = """
    user_id bigint, period string, org string, directorate string, goal_count bigint,
    last_updated_at timestamp_ntz
"""
CURRENT_GOALS_SCHEMA = """
    goal_id bigint, file_id bigint, row_no int, org string, owner_id bigint, goal_name string, target double,
    current_value double, due_date timestamp_ntz, last_updated_at timestamp_ntz, bucket string
"""


def _update_record_table(spark: SparkSession, folder: str) -> StreamTable:
    return StreamTable(spark, f"{folder}/record", UPDATE_RECORD_SCHEMA)


def start_update_record(
    goals: DataFrame, employees: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the number of distinct goals updated and the latest update time per roster employee and month.

    Spark's state store holds the deduplication state and running aggregates, so a batch rewrites only the
    affected month partitions.
    """
    updates_df = goals.dropna(
        subset=["owner_id", "goal_name", "last_updated_at"]
    ).select(
        F.col("owner_id").alias("user_id"),
        "goal_id",
        "last_updated_at",
        year_month("last_updated_at").alias("period"),
    )
    # Stack goal ID and timestamp into separate rows, so goals are deduplicated without losing timestamps for the max.
    stacked_df = updates_df.selectExpr(
        "user_id",
        "period",
        "stack(2, goal_id, null, null, last_updated_at) AS (goal, at)",
    )
    monthly_updates = stacked_df.dropDuplicates().groupBy("user_id", "period")
    monthly_updates = monthly_updates.agg(
        F.count("goal").alias("goal_count"), F.max("at").alias("last_updated_at")
    )
    roster_df = kpi_roster(employees).select("user_id", "org", "directorate")
    record_table = _update_record_table(goals.sparkSession, folder)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        enriched_df = changes_df.join(roster_df, "user_id")
        rewrite_partitions(
            [record_table],
            get_affected_partitions(changes_df),
            batch_id,
            lambda existing_df: [
                upsert_rows(existing_df, enriched_df, ["user_id", "period"])
            ],
        )

    return start_stateful_batch_query(monthly_updates, process_batch, folder, interval)


def read_update_record(spark: SparkSession, folder: str) -> DataFrame:
    """Read the KPI update record written to ``folder`` by ``start_update_record``."""
    return _update_record_table(spark, folder).read()


def _current_goals_table(spark: SparkSession, folder: str) -> StreamTable:
    return StreamTable(spark, f"{folder}/goals", CURRENT_GOALS_SCHEMA, "bucket")


def start_goal_upserts(
    landed_files: DataFrame,
    folder: str,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert JSON goal exports into one table, keeping each goal's entire record from the latest file.

    A batch rewrites only the ``buckets`` containing its goals. Files without a usable result are quarantined in
    ``<folder>/set_aside``.
    """
    goals_table = _current_goals_table(landed_files.sparkSession, folder)
    bucket_col = assign_bucket("goal_id", buckets, goals_table)

    def upsert_goals(updates_df: DataFrame, batch_id: int) -> None:
        def merge_latest_records(existing_df: DataFrame) -> list[DataFrame]:
            return [
                keep_first(
                    existing_df.unionByName(updates_df),
                    ["goal_id"],
                    [F.desc("file_id"), F.desc("row_no")],
                )
            ]

        rewrite_partitions(
            [goals_table],
            get_affected_partitions(updates_df, "bucket"),
            batch_id,
            merge_latest_records,
        )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        spark = files_df.sparkSession
        with cached(parse_envelopes(files_df)) as parsed_df:
            rejected_df = filter_rejected(parsed_df).select(
                "file_id", "org", "problem", "raw_text"
            )
            updates_df = (
                accepted(parsed_df)
                .filter("goal_id IS NOT NULL")
                .withColumn("bucket", bucket_col)
            )
            run_concurrently(
                spark,
                [
                    lambda: upsert_goals(updates_df, batch_id),
                    lambda: replace_table(
                        rejected_df, f"{folder}/set_aside/batch={batch_id}"
                    ),
                ],
            )

    return start_batch_query(
        filter_by_feed(landed_files, "goal_export"), process_batch, folder, interval
    )


def read_current_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the goals table written to ``folder`` by ``start_goal_upserts``."""
    return _current_goals_table(spark, folder).read().drop("bucket")
