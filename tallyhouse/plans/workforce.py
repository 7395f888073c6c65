"""Queries on employees, goals, KPIs, reviews, coaching and feedback."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.goals import CAPPED_POLICY, EXCEED_POLICY, SIMPLE_POLICY
from tallyhouse.plans.defaults import AS_OF, REVIEW_PERIOD, output_folder
from tallyhouse.reports import cycles, goal_history, goals, kpis, people
from tallyhouse.sources.saved_queries import run_for_periods
from tallyhouse.sources.tables import read_table, read_tables

UPDATED_GOALS_QUERY = """
    SELECT org, :start_day AS start_day, :end_day AS end_day, count(*) AS row_count,
           count(DISTINCT goal_id) AS goal_count, count(DISTINCT owner_id) AS owner_count
    FROM {goals}
    WHERE last_updated_at >= :start_day AND last_updated_at < date_add(:end_day, 1)
    GROUP BY org
"""


def active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active or pending employees who have a performance role, with their organisational details."""
    return people.roster(read_table(spark, data_dir, "employees")).select(
        *people.ROSTER_DETAIL_COLUMNS
    )


def activity_flags(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag whether each roster employee has been active in the month to date."""
    employees_df, activity_df = read_tables(
        spark, data_dir, "employees", "activity_counts"
    ).values()
    return people.flag_activity(people.roster(employees_df), activity_df, as_of)


def activity_month_detail(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return month-to-date activity counts for all users, including those not on the roster."""
    return people.month_activity(read_table(spark, data_dir, "activity_counts"), as_of)


def org_roster_skip_level(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the roster with skip-level managers and current-year goal totals, excluding test accounts."""
    employees_df, goal_totals_df = read_tables(
        spark, data_dir, "employees", "goal_totals"
    ).values()
    return people.org_roster(employees_df, goal_totals_df, as_of.year)


def directorate_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    review_period: str = REVIEW_PERIOD,
) -> DataFrame:
    """Aggregate headcount, activity, KPI updates, completed self reviews and mean achievement per directorate."""
    table_names = (
        "employees",
        "activity_counts",
        "goals",
        "review_assignments",
        "goal_totals",
    )
    return people.adoption_scorecard(
        *read_tables(spark, data_dir, *table_names).values(), as_of, review_period
    )


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager and hierarchy depth, flagging circular reporting lines."""
    return people.reporting_chains(read_table(spark, data_dir, "employees"))


def manager_team_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up headcount, activity and goals across each manager's direct and indirect reports."""
    tables = read_tables(spark, data_dir, "employees", "activity_counts", "goals")
    return people.team_totals(*tables.values(), as_of)


def goal_pace_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each goal row's status and its inputs: progress, day counts, expected completion and pace."""
    scored_df = goals.score_goals(
        read_table(spark, data_dir, "goals"), as_of, EXCEED_POLICY
    )
    return scored_df.select(
        "row_id",
        "goal_id",
        "progress",
        "elapsed",
        "total",
        "expected",
        "pace",
        "status",
    )


def goal_detail_first_rows(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Deduplicate goal details by goal, owner, due date, state and status, keeping the first exported row."""
    return goals.goal_detail(read_table(spark, data_dir, "goals"), as_of)


def goal_status_by_directorate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the goals in each directorate that are at risk, behind, on track or ahead."""
    employees_df, goals_df = read_tables(spark, data_dir, "employees", "goals").values()
    return goals.status_by_directorate(people.roster(employees_df), goals_df, as_of)


def goal_status_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2022, 1, 1),
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill nightly goal statuses through the day before ``as_of``, then load the ``as_of`` date incrementally."""
    goals_df = read_table(spark, data_dir, "goals")
    path = output_folder(spark, output, "statuses")
    run_date = as_of.date()
    for start_date, end_date in (
        (since.date(), run_date - timedelta(1)),
        (run_date, run_date),
    ):
        goal_history.extend_status_history(
            goals_df, start_date, end_date, path, as_of.time()
        )
    return goal_history.read_status_history(spark, path)


def goal_policy_comparison(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare goal statuses under the scoring policies of the three workbooks."""
    policies = {
        "capped": CAPPED_POLICY,
        "exceed": EXCEED_POLICY,
        "simple": SIMPLE_POLICY,
    }
    return goals.compare_policies(read_table(spark, data_dir, "goals"), as_of, policies)


def goal_updaters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of owners who updated goals per organisation, monthly and overall."""
    return goals.estimate_updaters(read_table(spark, data_dir, "goals"))


def goal_progress_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of goal progress per organisation and directorate."""
    return goals.progress_quantiles(read_table(spark, data_dir, "goals"))


def saved_query_by_period(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count updated goals and their owners per organisation: to date, month to date and for the year."""
    return run_for_periods(
        spark, UPDATED_GOALS_QUERY, as_of, goals=read_table(spark, data_dir, "goals")
    )


def _roster_and_staff_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    employees_df, goals_df = read_tables(spark, data_dir, "employees", "goals").values()
    roster_df = people.kpi_roster(employees_df)
    return roster_df, kpis.kpi_updates(kpis.exclude_board(roster_df), goals_df)


def kpi_updated_employees(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the staff who updated a KPI in the current month, by directorate."""
    _, updates_df = _roster_and_staff_updates(spark, data_dir)
    return kpis.updated_employees(updates_df, as_of)


def kpi_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's latest KPI update per month, ranked most recent first."""
    _, updates_df = _roster_and_staff_updates(spark, data_dir)
    return kpis.update_history(updates_df)


def employee_update_flags(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the roster with a 0/1 flag for a KPI update in the current month, joined on name."""
    roster_df, updates_df = _roster_and_staff_updates(spark, data_dir)
    flagged_df = kpis.with_update_months(
        roster_df, kpis.updates_this_month(updates_df, as_of), as_of
    )
    return flagged_df.selectExpr(
        "org",
        "user_id",
        "name AS employee_name",
        "directorate",
        "progress_month",
        "mtd_update",
    )


def employee_update_flags_by_id(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the KPI update flag joined on id and calendar month to the name-based flag, with mismatch reasons."""
    roster_df, updates_df = _roster_and_staff_updates(spark, data_dir)
    flags_df = kpis.compare_update_flags(
        roster_df.select("org", "user_id", "name", "directorate"), updates_df, as_of
    )
    return flags_df.withColumnRenamed("name", "employee_name")


def simple_employee_update_months(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per employee and KPI update month, including board members, with prior-year goal totals."""
    tables = read_tables(spark, data_dir, "employees", "goal_totals", "goals")
    roster_df = people.kpi_roster(tables["employees"])
    roster_totals_df = people.with_goal_totals(
        roster_df, tables["goal_totals"], as_of.year - 1
    ).selectExpr(
        "org",
        "user_id",
        "name",
        "superior AS manager_name",
        "total_weight",
        "progress_achievement",
    )
    return kpis.with_update_months(
        roster_totals_df, kpis.kpi_updates(roster_df, tables["goals"]), as_of
    )


def review_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return self and manager review progress per employee and cycle, with the manager's directorate."""
    employees_df, assignments_df = read_tables(
        spark, data_dir, "employees", "review_assignments"
    ).values()
    return cycles.review_progress(people.roster(employees_df), assignments_df)


def coaching_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paired employee and manager one-on-one answers, with the submission status."""
    employees_df, answers_df = read_tables(
        spark, data_dir, "employees", "cycle_answers"
    ).values()
    return cycles.coaching_answers(people.kpi_roster(employees_df), answers_df)


def feedback_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-text answers from feedback cycles."""
    return cycles.free_text_feedback(read_table(spark, data_dir, "cycle_answers"))


def feedback_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feedback row with its reviewee's mean rating on each of the eleven questions."""
    return cycles.feedback_ratings(read_table(spark, data_dir, "cycle_answers"))
