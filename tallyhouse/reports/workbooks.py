"""Entry points that rebuild and publish whole workbooks.

Each takes its input tables by name and validates them before writing. Tabs are replaced only once their
new content is complete, so a failed run does not affect readers and is always safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.goals import EXCEED_POLICY, SIMPLE_POLICY
from tallyhouse.operators.rows import rename_columns
from tallyhouse.periods import reporting_month
from tallyhouse.reports import cycles, kpis, people, posts
from tallyhouse.reports.goals import goal_detail, goal_summary
from tallyhouse.runtime import materialise, run_concurrently, scratch_tables
from tallyhouse.sinks.formats import TabLayout
from tallyhouse.sinks.periods import PeriodStore
from tallyhouse.sinks.snapshots import Snapshots
from tallyhouse.sinks.workbook import Workbook
from tallyhouse.sources.delimited import parse_sheets
from tallyhouse.sources.landed import get_latest_files, filter_by_feed
from tallyhouse.sources.tables import conform_inputs, conform_to_schema

log = logging.getLogger(__name__)

Inputs = Mapping[str, DataFrame]
Tabs = Mapping[str, DataFrame]
Layouts = Mapping[str, TabLayout]

KPI_INPUTS = ("employees", "goal_totals", "goals", "cycle_answers")
POST_INPUTS = ("posts", "landed_files")

CHECKIN_TABS = (
    "user",
    "user_raw",
    "activity",
    "activity_raw",
    "objective",
    "objective_raw",
)
KPI_TABS = (
    "staff",
    "board",
    "updated_user",
    "update_record",
    "user_data",
    "one_on_one",
)
LABEL_SUMMARY_TAB = "label_summary"

# Progress tab columns for the full and simple KPI workbooks.
KPI_PROGRESS_COLUMNS = """
    org row_no row_id external_id employee_name job_title salary_level department division directorate
    job_role goal_type progress_month goal_name kpi_dependency weight percentage kpi_status superior
    supersuperior update_state last_updated_at
""".split()
SIMPLE_PROGRESS_COLUMNS = """
    org row_no row_id employee_name job_title goal_name progress_month weight percentage goal_status
    manager_name update_state last_updated_at
""".split()

# Objective tabs are sorted by goal, and the other check-in tabs by user.
CHECKIN_LAYOUTS = {
    tab: TabLayout(("org", "goal_id" if "objective" in tab else "user_id"))
    for tab in CHECKIN_TABS
}

# Sort order and display headers for the KPI workbooks' tabs.
_ROW_NUMBER_ORDER = ("org", "row_no")
_PROGRESS_HEADERS = {
    "goal_type": "KPI Category",
    "goal_name": "KPI Name",
    "kpi_dependency": "Golongan KPI",
}
KPI_LAYOUTS = {
    "staff": TabLayout(_ROW_NUMBER_ORDER, _PROGRESS_HEADERS),
    "board": TabLayout(_ROW_NUMBER_ORDER, _PROGRESS_HEADERS),
    "progress": TabLayout(_ROW_NUMBER_ORDER, _PROGRESS_HEADERS),
    "updated_user": TabLayout(("org", "directorate", "employee_name")),
    "update_record": TabLayout(
        ("org", "-last_updated_at", "directorate", "employee_name", "progress_month")
    ),
    "user_data": TabLayout(("org", "user_id", "progress_month")),
    "one_on_one": TabLayout(
        ("org", "cycle_id", "user_id", "question_order"),
        {
            "name": "Employee Name",
            "employee_answer": "Jawaban Karyawan",
            "manager_answer": "Jawaban Manager",
        },
    ),
}

# Summary sheets are stored as one row per line, with cell values kept as raw strings.
SUMMARY_SCHEMA = "org string, file_id bigint, line_no int, label string, headers array<string>, cells array<string>"


def checkin_inputs(review_period: str | None) -> list[str]:
    """Return the input table names for the check-in workbook."""
    return [
        "employees",
        "activity_counts",
        "goals",
        *(["review_assignments"] if review_period else []),
    ]


def nightly_inputs(review_period: str | None) -> list[str]:
    """Return the input table names for the nightly run."""
    return list(dict.fromkeys([*checkin_inputs(review_period), *KPI_INPUTS]))


def review_tab(workbook: Workbook) -> PeriodStore:
    """Return the check-in workbook's review tab, partitioned by review period."""
    return workbook.periodic_tab(
        "review", "review_period", TabLayout(("org", "cycle_id", "user_id"))
    )


def refresh_checkin_workbook(
    inputs: Inputs,
    as_of: datetime,
    workbook: Workbook,
    review_period: str | None = None,
) -> None:
    """Publish the user, activity and objective tabs, each with a raw detail tab.

    If ``review_period`` is set, also overwrite that partition of the review tab. Other periods are preserved.
    """
    employees, activity, goals, *review_inputs = conform_inputs(
        inputs, checkin_inputs(review_period)
    )
    roster = people.roster(employees)
    tabs = {
        "user": roster.select(*people.ROSTER_SUMMARY_COLUMNS),
        "user_raw": roster.select(*people.ROSTER_DETAIL_COLUMNS),
        "activity": people.flag_activity(roster, activity, as_of),
        "activity_raw": people.month_activity(activity, as_of),
        "objective": goal_summary(goals, as_of),
        "objective_raw": goal_detail(goals, as_of),
    }
    with workbook.edition() as draft:
        writes = [partial(draft.publish, tabs, CHECKIN_LAYOUTS)]
        if review_period:
            (assignments,) = review_inputs
            reviews = cycles.review_progress(
                roster, assignments.filter(F.col("review_period") == review_period)
            )
            writes.append(partial(review_tab(draft).replace, review_period, reviews))
        run_concurrently(workbook.spark, writes)


def _publish_groups(
    workbook: Workbook, layouts: Layouts | None, *builders: Callable[[], Tabs]
) -> None:
    """Build and publish groups of KPI tabs concurrently, so no group blocks on another's intermediate results."""
    layouts = KPI_LAYOUTS | dict(layouts or {})
    with workbook.edition() as draft:
        run_concurrently(
            workbook.spark,
            [lambda build=build: draft.publish(build(), layouts) for build in builders],
        )


def refresh_kpi_workbook(
    inputs: Inputs,
    as_of: datetime,
    workbook: Workbook,
    match_year: bool = False,
    layouts: Layouts | None = None,
) -> None:
    """Publish the staff and board KPI tabs, the update tabs, the roster and the one-on-ones.

    Goals are joined and scored once, then reused across tabs. ``layouts`` overrides the default tab layouts.
    """
    employees, goal_totals, goals, answers = conform_inputs(inputs, KPI_INPUTS)

    def build_progress_tabs() -> Tabs:
        progress = rename_columns(
            kpis.numbered_kpis(scored),
            {"name": "employee_name", "status": "kpi_status"},
        )
        staff, board = kpis.split_board(
            materialise(progress.select(*KPI_PROGRESS_COLUMNS), "numbered-kpis")
        )
        return {"staff": staff, "board": board}

    def build_update_tabs() -> Tabs:
        updates = materialise(
            kpis.kpi_updates(kpis.exclude_board(roster), scored, "user_id"), "updates"
        )
        flagged = kpis.with_update_months(
            roster, kpis.updates_this_month(updates, as_of, match_year), as_of
        )
        return {
            "updated_user": kpis.updated_employees(updates, as_of, match_year),
            "update_record": kpis.update_history(updates),
            "user_data": rename_columns(flagged, {"name": "employee_name"}),
        }

    def build_coaching_tabs() -> Tabs:
        return {"one_on_one": cycles.coaching_answers(roster, answers)}

    with scratch_tables(workbook.spark):
        roster = materialise(
            people.org_roster(employees, goal_totals, as_of.year), "roster"
        )
        scored = materialise(
            kpis.kpi_rows(roster, goals, as_of, EXCEED_POLICY, match_year), "kpis"
        )
        _publish_groups(
            workbook,
            layouts,
            build_progress_tabs,
            build_update_tabs,
            build_coaching_tabs,
        )


def refresh_simple_kpi_workbook(
    inputs: Inputs,
    as_of: datetime,
    workbook: Workbook,
    totals_year: int | None = None,
    layouts: Layouts | None = None,
) -> None:
    """Publish KPIs with fractional progress and no board split, the user tabs and the feedback tabs.

    Goal totals come from ``totals_year``, which defaults to the previous year.
    """
    employees, goal_totals, goals, answers = conform_inputs(inputs, KPI_INPUTS)
    roster = people.kpi_roster(employees).select("org", *people.JOB_PROFILE_COLUMNS)
    roster = rename_columns(roster, {"superior": "manager_name"})

    def build_progress_tabs() -> Tabs:
        progress = rename_columns(
            kpis.numbered_kpis(scored),
            {"name": "employee_name", "status": "goal_status"},
        )
        return {"progress": progress.select(*SIMPLE_PROGRESS_COLUMNS)}

    def build_update_tabs() -> Tabs:
        updates = materialise(kpis.kpi_updates(roster, scored, "user_id"), "updates")
        with_totals = people.with_goal_totals(
            roster, goal_totals, totals_year or as_of.year - 1
        )
        return {
            "updated_user": kpis.updated_employees(updates, as_of),
            "update_record": kpis.update_history(updates),
            "user_data": kpis.with_update_months(with_totals, updates, as_of),
        }

    def build_feedback_tabs() -> Tabs:
        return {
            "feedback_text": cycles.free_text_feedback(answers),
            "feedback_ratings": cycles.feedback_ratings(answers),
        }

    with scratch_tables(workbook.spark):
        scored = materialise(kpis.kpi_rows(roster, goals, as_of, SIMPLE_POLICY), "kpis")
        _publish_groups(
            workbook,
            layouts,
            build_progress_tabs,
            build_update_tabs,
            build_feedback_tabs,
        )


def refresh_nightly(
    inputs: Inputs,
    as_of: datetime,
    checkin_workbook: Workbook,
    kpi_workbook: Workbook,
    review_period: str | None = None,
    retries: int = 1,
) -> None:
    """Publish the check-in workbook and, only once that has succeeded, the KPI workbook.

    A failed workbook is retried from the start, and the run fails once ``retries`` is exhausted.
    Inputs with missing columns fail fast, since retrying cannot fix them.
    """
    conform_inputs(inputs, nightly_inputs(review_period))
    pending_steps = [
        partial(
            refresh_checkin_workbook, inputs, as_of, checkin_workbook, review_period
        ),
        partial(refresh_kpi_workbook, inputs, as_of, kpi_workbook),
    ]
    while pending_steps:
        try:
            pending_steps[0]()
        except Exception as error:
            if retries <= 0:
                raise
            retries -= 1
            log.warning(
                "%s stopped and is run again: %s", pending_steps[0].func.__name__, error
            )
        else:
            pending_steps.pop(0)


def post_tab(workbook: Workbook) -> PeriodStore:
    """Return the post workbook's listings tab, partitioned by month."""
    return workbook.periodic_tab("posts", layout=TabLayout(_ROW_NUMBER_ORDER))


def summary_table(workbook: Workbook) -> Snapshots:
    """Return the post workbook's summary sheet store. Its earlier months cannot be rebuilt from the inputs."""
    return Snapshots(workbook.spark, workbook.path("summary"), SUMMARY_SCHEMA)


def load_summary_sheets(landed_files: DataFrame, workbook: Workbook) -> None:
    """Upsert each organisation's latest landed summary sheet, unless the stored one is already up to date."""
    table = summary_table(workbook)
    stored = table.read()
    stored_ids = stored.groupBy("org").agg(F.max("file_id").alias("stored_id"))
    latest_files = get_latest_files(
        filter_by_feed(landed_files, "summary"), "org"
    ).join(stored_ids, "org", "left")
    new_files = latest_files.filter("stored_id IS NULL OR file_id > stored_id")
    table.replace(
        stored.join(new_files.select("org"), "org", "left_anti").unionByName(
            parse_sheets(new_files)
        )
    )


def update_summary(
    month_posts: DataFrame, landed_files: DataFrame, as_of: date, workbook: Workbook
) -> None:
    """Ingest newly landed summary sheets, then merge the reporting month's counts into all sheets.

    The result is also published as the ``summary_cells`` tab, one row per cell, in the workbook's output format.
    """
    load_summary_sheets(landed_files, workbook)
    table = summary_table(workbook)
    table.replace(
        posts.merge_month_counts(table.read(), month_posts, reporting_month(as_of))
    )
    workbook.write(
        "summary_cells",
        posts.sheet_cells(table.read()),
        TabLayout(("org", "line_no", "column_no")),
    )


def publish_post_history(
    fetches: DataFrame,
    workbook: Workbook,
    author: str = posts.OFFICIAL_AUTHOR,
    link_prefix: str = posts.LINK_PREFIX,
) -> None:
    """Publish the listing of every month that has official posts."""
    with scratch_tables(workbook.spark):
        official_posts = materialise(
            posts.official_posts(conform_to_schema(fetches, "posts"), author), "posts"
        )
        post_tab(workbook).replace_present(
            posts.post_report(official_posts, link_prefix)
        )


def republish_post_workbook(
    inputs: Inputs,
    as_of: datetime,
    workbook: Workbook,
    author: str = posts.OFFICIAL_AUTHOR,
    link_prefix: str = posts.LINK_PREFIX,
) -> None:
    """Rebuild all monthly listings and their counts by label group from posts fetched before ``as_of``.

    Publishing is atomic: if any write fails, readers still see the last complete workbook. Months that no longer
    have posts are removed.
    """
    (fetches,) = conform_inputs(inputs, ["posts"])
    prior_fetches = fetches.filter(F.col("fetched_at") < timestamp_literal(as_of))
    with scratch_tables(workbook.spark), workbook.edition() as draft:
        official_posts = materialise(
            posts.official_posts(prior_fetches, author), "posts"
        )
        draft.write(
            "posts",
            posts.post_report(official_posts, link_prefix),
            TabLayout(_ROW_NUMBER_ORDER),
            by="period",
        )
        draft.write(
            LABEL_SUMMARY_TAB,
            posts.label_summary(official_posts),
            TabLayout(("org", "period", "label_group")),
        )


def _month_posts(fetches: DataFrame, as_of: date, author: str) -> DataFrame:
    return materialise(
        posts.official_posts(
            conform_to_schema(fetches, "posts"), author, reporting_month(as_of)
        ),
        "posts",
    )


def _replace_listing(
    month_posts: DataFrame, as_of: date, workbook: Workbook, link_prefix: str
) -> None:
    post_tab(workbook).replace(
        reporting_month(as_of).year_month, posts.post_report(month_posts, link_prefix)
    )


def publish_post_month(
    fetches: DataFrame,
    as_of: date,
    workbook: Workbook,
    author: str = posts.OFFICIAL_AUTHOR,
    link_prefix: str = posts.LINK_PREFIX,
) -> None:
    """Overwrite the reporting month's listing, or clear it if no posts remain."""
    with scratch_tables(workbook.spark):
        _replace_listing(
            _month_posts(fetches, as_of, author), as_of, workbook, link_prefix
        )


def refresh_post_workbook(
    inputs: Inputs,
    as_of: date,
    workbook: Workbook,
    author: str = posts.OFFICIAL_AUTHOR,
    link_prefix: str = posts.LINK_PREFIX,
) -> None:
    """Publish the reporting month's official posts and merge their counts into the summary sheets.

    A run on the first day of a month reports on the full previous month, finalising it.
    """
    fetches, landed_files = conform_inputs(inputs, POST_INPUTS)
    with scratch_tables(workbook.spark):
        month_posts = _month_posts(fetches, as_of, author)
        steps = [
            partial(_replace_listing, month_posts, as_of, workbook, link_prefix),
            partial(update_summary, month_posts, landed_files, as_of, workbook),
        ]
        run_concurrently(workbook.spark, steps)
