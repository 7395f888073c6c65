"""Nightly goal status history, stored as date spans. It is backfilled once and then updated incrementally.

The table is partitioned by ``spans``. The ``open`` partition holds each goal's latest span, and every run adds
a partition with the spans it closed. A nightly run therefore reads and rewrites one row per goal, regardless of
the length of the history.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, floor_days_between
from tallyhouse.functions.goals import (
    EXCEED_POLICY,
    GoalPolicy,
    expected_completion,
    goal_status,
    pace_ratio,
)
from tallyhouse.operators.rows import keep_first
from tallyhouse.runtime import create_small_df
from tallyhouse.sinks.folders import contains
from tallyhouse.sinks.staging import staged
from tallyhouse.sources.tables import conform_to_schema

NIGHTLY_RUN_TIME = time(22)

_STORED_SCHEMA = (
    "goal_id bigint, from_date date, to_date date, status string, spans string"
)


def _get_goal_versions(
    goals_df: DataFrame, first_run: datetime, num_runs: int, policy: GoalPolicy
) -> DataFrame:
    """Return the goal versions current for at least one nightly run, with zero-based ``first``/``last`` run indexes.

    Rows are deduplicated per goal and run before the shuffle, so a frequently exported goal is not a hot key.
    """
    changed_at = F.coalesce("last_updated_at", "date_created")
    versions_df = goals_df.filter(
        changed_at <= timestamp_literal(first_run + timedelta(num_runs - 1))
    ).select(
        "goal_id",
        "row_id",
        changed_at.alias("changed_at"),
        F.greatest(
            -floor_days_between(timestamp_literal(first_run), changed_at), F.lit(0)
        )
        .cast("int")
        .alias("first"),
        policy.progress().alias("progress"),
        floor_days_between(timestamp_literal(first_run), "start_date").alias("elapsed"),
        floor_days_between("due_date", "start_date").alias("total"),
    )
    latest_df = keep_first(
        versions_df, ["goal_id", "first"], [F.desc("changed_at"), F.desc("row_id")]
    )
    next_version_start = F.lead("first", 1, num_runs).over(
        Window.partitionBy("goal_id").orderBy("first")
    )
    return latest_df.withColumn("last", next_version_start - 1)


def status_changes(
    goals_df: DataFrame,
    start_date: date,
    end_date: date,
    run_time: time = NIGHTLY_RUN_TIME,
    policy: GoalPolicy = EXCEED_POLICY,
) -> DataFrame:
    """Return each goal's ``status`` for every ``from_date`` on which a version takes effect or the status changes.

    All dates are scored in one pass over the goals. Unchanged dates are filtered out in the task that
    scores them, so the shuffle size does not grow with the number of dates.
    """
    versions_df = _get_goal_versions(
        goals_df,
        datetime.combine(start_date, run_time),
        (end_date - start_date).days + 1,
        policy,
    )
    elapsed = F.col("elapsed") + F.col("night")
    is_version_start = F.col("night") == F.col("first")
    expected_columns = {
        "tonight": expected_completion(elapsed, "total"),
        "before": expected_completion(elapsed - 1, "total"),
    }
    pace_columns = {
        day: pace_ratio(
            "progress", F.col(day) * policy.full_progress, policy.pace_when_ahead
        )
        for day in expected_columns
    }
    # The generator blocks predicate pushdown, which would expand the status filter into one huge expression.
    statuses = F.inline(
        F.array(
            F.struct(
                goal_status("tonight").alias("status"),
                goal_status("before").alias("was"),
            )
        )
    )
    return (
        versions_df.withColumn("night", F.explode(F.sequence("first", "last")))
        .withColumns(expected_columns)
        .filter(is_version_start | (F.col("tonight") != F.col("before")))
        .withColumns(pace_columns)
        .select("goal_id", "night", "first", statuses)
        .filter(is_version_start | (F.col("status") != F.col("was")))
        .select(
            "goal_id",
            F.date_add(F.lit(start_date), "night").alias("from_date"),
            "status",
        )
    )


def status_spans(changes_df: DataFrame, end_date: date) -> DataFrame:
    """Merge each goal's consecutive rows with equal ``status`` into spans, ``from_date`` to ``to_date`` inclusive."""
    goal_window = Window.partitionBy("goal_id").orderBy("from_date")
    span_starts_df = changes_df.withColumn(
        "before", F.lag("status").over(goal_window)
    ).filter("NOT status <=> before")
    to_date = F.coalesce(
        F.date_sub(F.lead("from_date").over(goal_window), 1), F.lit(end_date)
    )
    return span_starts_df.select(
        "goal_id", "from_date", to_date.alias("to_date"), "status"
    )


def _read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    if contains(spark, path, "spans=*"):
        return spark.read.schema(_STORED_SCHEMA).parquet(path)
    return create_small_df(spark, [], _STORED_SCHEMA)


def read_status_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all status spans from the history stored at ``path``."""
    return _read_stored_history(spark, path).drop("spans")


def extend_status_history(
    goals_df: DataFrame,
    start_date: date,
    end_date: date,
    path: str,
    run_time: time = NIGHTLY_RUN_TIME,
    policy: GoalPolicy = EXCEED_POLICY,
) -> None:
    """Score each date from ``start_date`` to ``end_date`` as of ``run_time`` and update the history at ``path``.

    Each date uses the goal's latest row at that time by update timestamp, falling back to creation timestamp.
    Ties go to the later export. An existing history resumes after its last date and ignores ``start_date``, so
    no date is scored twice, missed runs are backfilled and reruns are idempotent. A failed run leaves the
    history unchanged.
    """
    spark = goals_df.sparkSession
    goals_df = conform_to_schema(goals_df, "goals")
    with staged(spark, path) as staging_path:
        open_spans_df = _read_stored_history(spark, path).filter("spans = 'open'")
        if open_span := open_spans_df.first():
            start_date = open_span["to_date"] + timedelta(1)
        if start_date <= end_date:
            changes_df = status_changes(
                goals_df, start_date, end_date, run_time, policy
            )
            spans_df = status_spans(
                changes_df.union(open_spans_df.select(*changes_df.columns)), end_date
            )
            partition_value = F.when(F.col("to_date") == end_date, "open").otherwise(
                f"closed-by-{end_date}"
            )
            spans_df.withColumn("spans", partition_value).write.partitionBy(
                "spans"
            ).parquet(staging_path)
