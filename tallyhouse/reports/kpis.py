"""KPI reports: each employee's scored goals, and who keeps them up to date.

By default, "current month" matches the month name in any year, consistent with the existing workbooks.
Pass ``match_year=True`` to match the year as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_month, month_name
from tallyhouse.functions.goals import EXCEED_POLICY, GoalPolicy, goal_update_status
from tallyhouse.functions.labels import case_when
from tallyhouse.operators.joins import skew_safe_left_join, skew_safe_lookup
from tallyhouse.operators.ordering import ascending, number_rows, rank_latest_first
from tallyhouse.periods import calendar_month
from tallyhouse.reports.goals import score_goals
from tallyhouse.runtime import materialise

# The board's directorate, and the only class of KPI that is reported for its members.
BOARD = "Board of Management"
BOARD_KPI_CLASS = "Predefined KPI"

# Alternative join keys for matching updates to employees.
BY_NAME = ("org", "name")
BY_ID = ("user_id",)


def _scored_kpis(
    goals: DataFrame, as_of: datetime, policy: GoalPolicy, match_year: bool
) -> DataFrame:
    return score_goals(goals, as_of, policy).select(
        F.col("owner_id").alias("user_id"),
        *"goal_id row_id goal_type goal_name kpi_dependency weight status last_updated_at".split(),
        F.col("progress").alias("percentage"),
        month_name("last_updated_at").alias("progress_month"),
        goal_update_status("last_updated_at", as_of, match_year).alias("update_state"),
    )


def kpi_rows(
    people: DataFrame,
    goals: DataFrame,
    as_of: datetime,
    policy: GoalPolicy = EXCEED_POLICY,
    match_year: bool = False,
) -> DataFrame:
    """Left join employees to their scored goal rows. Employees without goals appear once."""
    return skew_safe_left_join(
        people, _scored_kpis(goals, as_of, policy, match_year), ["user_id"]
    )


def numbered_kpis(kpis: DataFrame) -> DataFrame:
    """Add a zero-based ``row_no`` per organisation to the output of ``kpi_rows`` and keep only named goals.

    Rows are numbered before unnamed goals and employees without goals are dropped. This leaves gaps, but
    naming a goal later does not renumber the rest. The input is read three times, so materialise it first.
    """
    numbered = number_rows(kpis, ascending("user_id", "goal_id", "row_id"), by=["org"])
    return numbered.filter("goal_name IS NOT NULL")


def exclude_board(df: DataFrame, board: str = BOARD) -> DataFrame:
    """Filter out board members, keeping rows with a null directorate."""
    return df.filter(~F.col("directorate").eqNullSafe(board))


def split_board(
    kpis: DataFrame, board: str = BOARD, kpi_class: str = BOARD_KPI_CLASS
) -> tuple[DataFrame, DataFrame]:
    """Split KPIs into staff and board DataFrames. Board KPIs outside ``kpi_class`` are dropped."""
    is_board_kpi = (F.col("directorate") == board) & (
        F.col("kpi_dependency") == kpi_class
    )
    return exclude_board(kpis, board), kpis.filter(is_board_kpi)


def kpi_updates(
    people: DataFrame, goals: DataFrame, owner_col: str = "owner_id"
) -> DataFrame:
    """Return one row per employee and calendar month in which one of their named goals was last updated.

    Goals are aggregated by month before the join, so an account with many goals adds few rows.
    """
    monthly_updates = (
        goals.dropna(subset=["goal_name", "last_updated_at"])
        .groupBy(
            F.col(owner_col).alias("user_id"),
            F.trunc(F.col("last_updated_at").cast("date"), "month"),
        )
        .agg(F.max("last_updated_at").alias("last_updated_at"))
        .select(
            "user_id",
            month_name("last_updated_at").alias("progress_month"),
            "last_updated_at",
        )
    )
    return people.select("user_id", "org", "directorate", "name").join(
        monthly_updates, "user_id"
    )


def updates_this_month(
    updates: DataFrame, as_of: date, match_year: bool = False
) -> DataFrame:
    """Filter updates to the current month."""
    return updates.filter(in_month("last_updated_at", as_of, match_year))


def updated_employees(
    updates: DataFrame, as_of: date, match_year: bool = False
) -> DataFrame:
    """List employee names with a current-month update per directorate, flagging those with one in the current year."""
    in_current_year = in_month("last_updated_at", as_of, match_year=True)
    current_updates = updates_this_month(updates, as_of, match_year).withColumnRenamed(
        "name", "employee_name"
    )
    return current_updates.groupBy("org", "directorate", "employee_name").agg(
        F.max(in_current_year).alias("in_current_year")
    )


def update_history(updates: DataFrame) -> DataFrame:
    """Return the latest update time per employee name and month, ranked by recency within each organisation."""
    by_month = updates.groupBy(
        "org", "directorate", F.col("name").alias("employee_name"), "progress_month"
    )
    latest = by_month.agg(F.max("last_updated_at").alias("last_updated_at"))
    return rank_latest_first(
        materialise(latest, "update-months"), "last_updated_at", ["org"], "recency_rank"
    )


def with_update_months(
    people: DataFrame,
    updates: DataFrame,
    as_of: date,
    join_keys: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Left join employees to their update months and flag the current month in ``mtd_update``.

    Joining ``BY_NAME`` gives employees with the same name each other's months, once per directorate; ``BY_ID`` does not.
    """
    months = (
        updates.select(*join_keys, "directorate", "progress_month")
        .distinct()
        .drop("directorate")
    )
    is_current_month = F.col("progress_month").eqNullSafe(
        calendar_month(as_of).month_name
    )
    joined = people.join(months, list(join_keys), "left")
    return joined.select(
        *people.columns,
        "progress_month",
        is_current_month.cast("int").alias("mtd_update"),
    )


def compare_update_flags(
    people: DataFrame, updates: DataFrame, as_of: date
) -> DataFrame:
    """Add and compare two update flags: one matched by id and calendar month, the other by name and month name.

    ``difference`` gives the mismatch reason (``no_name``, ``other_year`` or ``namesake``), or null if the flags agree.
    """
    any_year_updates = materialise(updates_this_month(updates, as_of), "updates")
    updated_ids = any_year_updates.groupBy(*BY_ID).agg(
        F.max(in_month("last_updated_at", as_of, match_year=True)).alias("this_year")
    )
    updated_names = (
        any_year_updates.select(*BY_NAME).distinct().withColumn("named", F.lit(True))
    )
    id_flag = F.col("this_year").eqNullSafe(True)
    name_flag = F.col("named").isNotNull()
    reasons = [
        (id_flag == name_flag, None),
        (id_flag, "no_name"),
        (F.col("this_year").isNotNull(), "other_year"),
    ]
    return skew_safe_lookup(
        people.join(updated_ids, list(BY_ID), "left"), updated_names, BY_NAME
    ).select(
        *people.columns,
        id_flag.cast("int").alias("mtd_update"),
        name_flag.cast("int").alias("mtd_update_by_name"),
        case_when(reasons, default="namesake").alias("difference"),
    )
