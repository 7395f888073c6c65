"""Rosters, activity and the reporting hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import finite_or_null
from tallyhouse.functions.dates import in_month
from tallyhouse.operators.hierarchy import find_roots, descendant_totals
from tallyhouse.operators.joins import skew_safe_left_join, skew_safe_lookup
from tallyhouse.operators.rows import exclude_matching
from tallyhouse.periods import month_to_date

# Account states included in the roster, and the name pattern that identifies test accounts.
ROSTER_STATES = ("active", "pending")
TEST_ACCOUNT_PATTERN = "Test"

# Activity tab labels for employees with and without activity.
ACTIVE, INACTIVE = "Aktif", "Tidak Aktif"

# Output columns for the user tab, the raw user and activity tabs, and job profiles in the KPI workbooks.
ROSTER_SUMMARY_COLUMNS = (
    "org email user_id name state manager_name directorate department".split()
)
ROSTER_DETAIL_COLUMNS = """
    org user_id email name state registered_at first_login_at performance_role job_title manager_position
    manager_name directorate department division salary_level region city
""".split()
ACTIVITY_DETAIL_COLUMNS = """
    org user_id name directorate department division create_goal complete_goal update_goal edit_goal
    comment_goal review_goal goal_alignment total_recognition_given total_feedback_given create_task
    complete_task update_task edit_task comment_task review_task
""".split()
JOB_PROFILE_COLUMNS = """
    user_id external_id name job_title salary_level division department directorate job_role superior
""".split()


def is_on_roster() -> Column:
    """Return a predicate matching active or pending employees who have a performance role."""
    return F.col("state").isin(*ROSTER_STATES) & F.col("performance_role").isNotNull()


def roster(employees: DataFrame) -> DataFrame:
    """Return the employees who are on the roster."""
    return employees.filter(is_on_roster())


def kpi_roster(
    employees: DataFrame, test_account_pattern: str = TEST_ACCOUNT_PATTERN
) -> DataFrame:
    """Return the roster without test accounts. Employees with a null name are kept."""
    return exclude_matching(roster(employees), "name", test_account_pattern)


def month_activity(activity: DataFrame, as_of: date) -> DataFrame:
    """Return the current month's activity counts for all users, including those not on the roster."""
    return activity.filter(
        F.col("period_start") == month_to_date(as_of).first_day
    ).select(*ACTIVITY_DETAIL_COLUMNS)


def flag_activity(people: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Label each employee active once per activity row this month, regardless of its counts, or else inactive once."""
    active_users = month_activity(activity, as_of).select(
        "user_id", F.lit(ACTIVE).alias("total_activity")
    )
    flagged = skew_safe_left_join(
        people.select("org", "user_id"), active_users, ["user_id"]
    )
    return flagged.fillna({"total_activity": INACTIVE}).select(
        "org", "user_id", "total_activity"
    )


def with_skip_level_manager(people: DataFrame) -> DataFrame:
    """Add ``supersuperior``, the skip-level manager's name, or null if the direct manager is not in ``people``."""
    managers = people.selectExpr("user_id AS superior_id", "superior AS supersuperior")
    return people.join(managers, "superior_id", "left")


def with_goal_totals(people: DataFrame, goal_totals: DataFrame, year: int) -> DataFrame:
    """Add ``total_weight`` and ``progress_achievement`` for the given year."""
    totals = goal_totals.filter(F.col("period_year") == year).selectExpr(
        "user_id",
        "total_parent_weight AS total_weight",
        "total_parent_percentage AS progress_achievement",
    )
    return people.join(totals, "user_id", "left").select(
        *people.columns, "total_weight", "progress_achievement"
    )


def org_roster(employees: DataFrame, goal_totals: DataFrame, year: int) -> DataFrame:
    """Return the KPI roster with job details, direct and skip-level managers, and the year's goal totals."""
    people = with_goal_totals(
        with_skip_level_manager(kpi_roster(employees)), goal_totals, year
    )
    return people.select(
        "org",
        *JOB_PROFILE_COLUMNS,
        "supersuperior",
        "total_weight",
        "progress_achievement",
    )


def _flag_distinct_keys(df: DataFrame, flag_col: str, *keys: str) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to 1. Deduplicating prevents join fan-out."""
    return df.selectExpr(*keys).distinct().withColumn(flag_col, F.lit(1))


def adoption_scorecard(
    employees: DataFrame,
    activity: DataFrame,
    goals: DataFrame,
    assignments: DataFrame,
    goal_totals: DataFrame,
    as_of: date,
    review_period: str,
) -> DataFrame:
    """Count the roster employees per directorate who are active, updated goals or completed a self-review."""
    updates = goals.filter(in_month("last_updated_at", as_of, match_year=True))
    reviews = assignments.filter(F.col("review_period") == review_period)
    reviews = reviews.filter("review_type = 'self_review' AND state = 'done'")
    people = (
        with_goal_totals(roster(employees), goal_totals, as_of.year)
        .join(
            _flag_distinct_keys(month_activity(activity, as_of), "active", "user_id"),
            "user_id",
            "left",
        )
        .join(
            _flag_distinct_keys(updates, "updating", "owner_id AS user_id"),
            "user_id",
            "left",
        )
    )
    people = skew_safe_lookup(
        people,
        _flag_distinct_keys(reviews, "reviewed", "org", "reviewee_email AS email"),
        ["org", "email"],
    )
    return people.groupBy("org", "directorate").agg(
        F.count("*").alias("headcount"),
        F.count("active").alias("active_users"),
        F.count("updating").alias("updating_users"),
        F.count("reviewed").alias("self_reviewed_users"),
        (F.count("active") / F.count("*")).alias("active_share"),
        F.avg(finite_or_null("progress_achievement")).alias("mean_achievement"),
    )


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's top-level manager and depth in the hierarchy, flagging cycles."""
    chains = find_roots(
        employees.select("user_id", "org", "superior_id"), "user_id", "superior_id"
    )
    return chains.drop("superior_id")


def team_totals(
    employees: DataFrame, activity: DataFrame, goals: DataFrame, as_of: date
) -> DataFrame:
    """Count each manager's direct reports, and roll up headcount, active members and goals from all levels below."""
    goal_counts = goals.groupBy(F.col("owner_id").alias("user_id")).agg(
        F.countDistinct("goal_id").alias("goals")
    )
    members = (
        employees.join(
            _flag_distinct_keys(month_activity(activity, as_of), "active", "user_id"),
            "user_id",
            "left",
        )
        .join(goal_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "superior_id",
            "1L AS team_size",
            "coalesce(active, 0L) AS active_members",
            "coalesce(goals, 0L) AS team_goals",
        )
    )
    teams = descendant_totals(
        members, "user_id", "superior_id", ["team_size", "active_members", "team_goals"]
    )
    by_manager = employees.filter("superior_id != user_id").groupBy(
        F.col("superior_id").alias("user_id")
    )
    return by_manager.agg(F.count("*").alias("direct_reports")).join(teams, "user_id")
