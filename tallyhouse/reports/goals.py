"""Goal status reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import finite_or_null
from tallyhouse.functions.dates import timestamp_literal, floor_days_between, year_month
from tallyhouse.functions.goals import (
    CAPPED_POLICY,
    EXCEED_POLICY,
    GoalPolicy,
    expected_completion,
    goal_status,
    pace_ratio,
)
from tallyhouse.operators.rows import keep_first

# Output columns for the objective tab and its raw detail tab.
GOAL_SUMMARY_COLUMNS = "org goal_id goal_type owner_name owner_id directorate due_date status goal_state".split()
GOAL_DETAIL_COLUMNS = """
    row_id org goal_id goal_name objective_type goal_type weight complexity description target current_value
    metrics label creator_name owner_name owner_email reviewer_name goal_state followers date_created
    start_date due_date completion_date review_date overdue_status recurrence last_activity last_updated_at
    review_comment average_score review_score status
""".split()

# 2^14 HyperLogLog registers give a standard error of 0.8%; a quantile accuracy of 2,000 gives a rank error of 0.05%.
SKETCH_LOG_SIZE = 14
QUANTILE_ACCURACY = 2_000


def _with_schedule(goals_df: DataFrame, as_of: datetime) -> DataFrame:
    day_counts = {
        "elapsed": floor_days_between(timestamp_literal(as_of), "start_date"),
        "total": floor_days_between("due_date", "start_date"),
    }
    return goals_df.withColumns(day_counts).withColumn(
        "expected", expected_completion("elapsed", "total")
    )


def _pace(progress_col: str, policy: GoalPolicy) -> Column:
    return pace_ratio(
        progress_col, F.col("expected") * policy.full_progress, policy.pace_when_ahead
    )


def score_goals(
    goals_df: DataFrame, as_of: datetime, policy: GoalPolicy = EXCEED_POLICY
) -> DataFrame:
    """Add ``elapsed`` and ``total`` days, ``expected``, ``progress``, ``pace`` and ``status``.

    The status is computed before infinite progress and pace values are replaced with null.
    """
    pace_df = _with_schedule(goals_df, as_of).withColumn("progress", policy.progress())
    pace_df = pace_df.withColumn("pace", _pace("progress", policy))
    return pace_df.withColumns(
        {
            "status": goal_status("pace"),
            "progress": finite_or_null("progress"),
            "pace": finite_or_null("pace"),
        }
    )


def goal_summary(
    goals_df: DataFrame, as_of: datetime, policy: GoalPolicy = CAPPED_POLICY
) -> DataFrame:
    """Return the distinct combinations of goal, owner, due date, state and status."""
    return score_goals(goals_df, as_of, policy).select(*GOAL_SUMMARY_COLUMNS).distinct()


def goal_detail(
    goals_df: DataFrame, as_of: datetime, policy: GoalPolicy = CAPPED_POLICY
) -> DataFrame:
    """Deduplicate goal details by the summary columns and owner email, keeping the first exported row."""
    scored_df = score_goals(goals_df, as_of, policy)
    return keep_first(
        scored_df, [*GOAL_SUMMARY_COLUMNS, "owner_email"], ["row_id"]
    ).select(*GOAL_DETAIL_COLUMNS)


def status_by_directorate(
    roster_df: DataFrame,
    goals_df: DataFrame,
    as_of: datetime,
    policy: GoalPolicy = EXCEED_POLICY,
) -> DataFrame:
    """Return each status's count and share per owner's directorate, using only each goal's first exported row."""
    deduplicated_df = keep_first(
        score_goals(goals_df, as_of, policy), ["goal_id"], ["row_id"]
    )
    # Pre-aggregate to avoid join skew: each owner has at most five rows, regardless of their goal count.
    owner_counts_df = deduplicated_df.groupBy(
        F.col("owner_id").alias("user_id"), "status"
    ).count()
    status_counts_df = (
        owner_counts_df.join(
            roster_df.select("user_id", "org", "directorate"), "user_id"
        )
        .groupBy("org", "directorate", "status")
        .agg(F.sum("count").alias("goal_count"))
    )
    directorate_total = F.sum("goal_count").over(
        Window.partitionBy("org", "directorate")
    )
    return status_counts_df.withColumn(
        "goal_share", F.col("goal_count") / directorate_total
    )


def compare_policies(
    goals_df: DataFrame, as_of: datetime, policies: Mapping[str, GoalPolicy]
) -> DataFrame:
    """Count rows per organisation and status combination, with one ``<name>_status`` column per policy."""
    policy_by_column = {f"{name}_status": policy for name, policy in policies.items()}
    scored_df = (
        _with_schedule(goals_df, as_of)
        .withColumns(
            {column: policy.progress() for column, policy in policy_by_column.items()}
        )
        .withColumns(
            {
                column: _pace(column, policy)
                for column, policy in policy_by_column.items()
            }
        )
        .withColumns({column: goal_status(column) for column in policy_by_column})
    )
    return scored_df.groupBy("org", *policy_by_column).agg(
        F.count("*").alias("row_count")
    )


def estimate_updaters(goals_df: DataFrame) -> DataFrame:
    """Estimate the distinct count of owners who updated goals per organisation, monthly and over ``all`` months.

    The monthly HyperLogLog sketches are merged for the overall estimate, so the goals are scanned only once.
    """
    monthly_sketches_df = (
        goals_df.dropna(subset=["owner_id", "last_updated_at"])
        .groupBy(
            "org",
            F.trunc(F.col("last_updated_at").cast("date"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("owner_id", SKETCH_LOG_SIZE).alias("owners"),
        )
    )
    return (
        monthly_sketches_df.withColumn(
            "period", F.explode(F.array(year_month("month"), F.lit("all")))
        )
        .groupBy("org", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("approx_owners"),
        )
    )


def progress_quantiles(
    goals_df: DataFrame, policy: GoalPolicy = EXCEED_POLICY
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of finite progress values per organisation and directorate."""
    quantiles_df = (
        goals_df.withColumn("progress", policy.progress())
        .withColumn("progress", finite_or_null("progress"))
        .groupBy("org", "directorate")
        .agg(
            F.count("progress").alias("row_count"),
            F.percentile_approx("progress", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
    )
    return quantiles_df.filter("row_count > 0").selectExpr(
        "org",
        "directorate",
        "row_count",
        "at[0] AS p10",
        "at[1] AS p50",
        "at[2] AS p90",
    )
