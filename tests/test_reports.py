"""Tests for report logic and workbook refreshes, using a small synthetic organisation."""

import math
from datetime import date, datetime

import pytest

from tallyhouse.operators.rows import MissingColumnsError
from tallyhouse.plans import workforce, workforce_sql
from tallyhouse.reports import cycles, kpis, people, workbooks
from tallyhouse.sinks.formats import Csv
from tallyhouse.sinks.workbook import Workbook
from tests.support import (
    assert_rows,
    read_files_recursively,
    collect_records,
    collect_sorted_rows,
    run_sql,
    make_input_df,
)

NOW = datetime(2022, 7, 15, 22)


@pytest.fixture(scope="module")
def inputs(spark):
    employees = [
        {
            "user_id": 1,
            "name": "Ada",
            "email": "ada@example.com",
            "directorate": kpis.BOARD,
            "superior": "Chair",
        },
        {
            "user_id": 2,
            "name": "Bo",
            "email": "bo@example.com",
            "directorate": "Sales",
            "superior_id": 1,
        },
        {"user_id": 3, "name": "Bo", "directorate": "Ops", "superior_id": 6},
        {"user_id": 4, "name": None, "directorate": None},
        {"user_id": 5, "name": "Test Account"},
        {"user_id": 6, "name": "Gone", "state": "inactive", "superior": "Ada"},
    ]
    goals = [
        {
            "row_id": 1,
            "goal_id": 11,
            "owner_id": 1,
            "kpi_dependency": kpis.BOARD_KPI_CLASS,
        },
        {"row_id": 2, "goal_id": 10, "owner_id": 1},
        {
            "row_id": 3,
            "goal_id": 12,
            "owner_id": 2,
            "last_updated_at": datetime(2021, 7, 30),
        },
        {
            "row_id": 4,
            "goal_id": 13,
            "owner_id": 2,
            "goal_name": None,
            "last_updated_at": NOW,
        },
        {"row_id": 5, "goal_id": 14, "owner_id": 4, "last_updated_at": NOW},
        {"row_id": 6, "goal_id": 15, "owner_id": 5, "last_updated_at": NOW},
    ]
    manager_review = {
        "review_type": "manager_review",
        "reviewer_email": "ada@example.com",
        "reviewer_name": "Ada",
    }
    assignments = [
        {
            "cycle_id": 1,
            "review_period": "2022-Q1",
            "review_type": "self_review",
            "state": "done",
        },
        {
            "cycle_id": 1,
            "review_period": "2022-Q1",
            "state": "in_progress",
            **manager_review,
        },
        {
            "cycle_id": 2,
            "review_period": "2022-Q2",
            "review_type": "self_review",
            "state": "paused",
        },
        {
            "cycle_id": 2,
            "review_period": "2022-Q2",
            "state": "incomplete",
            **manager_review,
        },
    ]
    return {
        "employees": make_input_df(
            spark,
            "employees",
            employees,
            org="acme",
            state="active",
            performance_role="",
        ),
        "goals": make_input_df(spark, "goals", goals, org="acme", goal_name="Grow"),
        "review_assignments": make_input_df(
            spark,
            "review_assignments",
            assignments,
            org="acme",
            reviewee_email="bo@example.com",
        ),
        **{
            name: make_input_df(spark, name, [])
            for name in ("activity_counts", "goal_totals", "cycle_answers")
        },
    }


def test_skip_level_manager_is_null_when_manager_is_inactive(inputs):
    roster_df = people.org_roster(inputs["employees"], inputs["goal_totals"], 2022)
    assert collect_sorted_rows(roster_df, "user_id", "supersuperior") == [
        (1, None),
        (2, "Chair"),
        (3, None),
        (4, None),
    ]


def test_incomplete_manager_review_is_reported_as_null(inputs):
    progress_df = cycles.review_progress(
        people.roster(inputs["employees"]), inputs["review_assignments"]
    )
    assert collect_sorted_rows(
        progress_df,
        "cycle_id",
        "self_review_progress",
        "reviewer_directorate",
        "manager_review_progress",
    ) == [
        (1, "Done", kpis.BOARD, "Not Done"),
        (2, "paused", None, None),
    ]


@pytest.mark.parametrize(
    ("match_on", "match_year", "flagged"),
    [
        (kpis.BY_NAME, False, [2, 3]),
        (kpis.BY_ID, False, [2, 4]),
        (kpis.BY_ID, True, [4]),
    ],
)
def test_update_flags_by_name_by_id_and_by_year(inputs, match_on, match_year, flagged):
    roster_df = people.kpi_roster(inputs["employees"])
    updates_df = kpis.updates_this_month(
        kpis.kpi_updates(roster_df, inputs["goals"]), NOW, match_year
    )
    flags_df = kpis.with_update_months(roster_df, updates_df, NOW, match_on)
    assert collect_sorted_rows(flags_df, "user_id", "mtd_update") == [
        (user_id, int(user_id in flagged)) for user_id in (1, 2, 3, 4)
    ]


def test_review_refresh_overwrites_only_its_own_period(spark, inputs, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    for period in ("2022-Q1", "2022-Q2", "2022-Q2", None):
        workbooks.refresh_checkin_workbook(inputs, NOW, workbook, period)
    assert collect_sorted_rows(
        workbooks.review_tab(workbook).read(), "review_period"
    ) == [("2022-Q1",), ("2022-Q2",)]
    assert [workbook.read(tab).count() for tab in workbooks.CHECKIN_TABS] == [
        5,
        5,
        5,
        0,
        6,
        6,
    ]


@pytest.mark.parametrize(
    "refresh",
    [
        workbooks.refresh_checkin_workbook,
        workbooks.refresh_kpi_workbook,
        workbooks.refresh_simple_kpi_workbook,
    ],
)
def test_missing_column_raises_before_any_write(spark, inputs, tmp_path, refresh):
    with pytest.raises(MissingColumnsError, match="due_date"):
        refresh(
            inputs | {"goals": inputs["goals"].drop("due_date")},
            NOW,
            Workbook(spark, str(tmp_path)),
        )
    assert not list(tmp_path.iterdir())


def test_simple_kpi_workbook_includes_board_rows(spark, inputs, tmp_path):
    workbook = Workbook(spark, str(tmp_path), Csv())
    workbooks.refresh_simple_kpi_workbook(inputs, NOW, workbook)
    assert collect_sorted_rows(workbook.read("progress"), "row_no", "row_id") == [
        (0, 2),
        (1, 1),
        (2, 3),
        (5, 5),
    ]
    assert len(list(tmp_path.iterdir())) == 6


class FlakyWriter(Workbook):
    """Workbook that fails a given number of writes to one tab and records successful writes."""

    def __init__(self, spark, output_dir, tab=None, failures=0):
        super().__init__(spark, str(output_dir))
        self.outages, self.written = [tab] * failures, []

    def write(self, tab, *args, **options):
        if tab in self.outages:
            self.outages.remove(tab)
            raise OSError("made-up outage for the test")
        super().write(tab, *args, **options)
        self.written.append(tab)


def test_nightly_retry_resumes_from_failed_workbook(spark, inputs, tmp_path):
    checkin_workbook = FlakyWriter(spark, tmp_path / "checkin")
    kpi_workbook = FlakyWriter(spark, tmp_path / "kpi", "board", failures=1)
    workbooks.refresh_nightly(inputs, NOW, checkin_workbook, kpi_workbook)
    assert sorted(checkin_workbook.written) == sorted(workbooks.CHECKIN_TABS)
    assert set(kpi_workbook.written) == set(workbooks.KPI_TABS)
    # Gaps in row_no: 0 is a board KPI of another class, 3 an unnamed goal and 4 an employee without goals.
    assert collect_sorted_rows(kpi_workbook.read("staff"), "row_no", "row_id") == [
        (2, 3),
        (5, 5),
    ]
    assert collect_sorted_rows(kpi_workbook.read("board"), "row_no", "row_id") == [
        (1, 1)
    ]


def test_nightly_refresh_raises_on_second_failure_and_skips_kpi_workbook(
    spark, inputs, tmp_path
):
    checkin_workbook = FlakyWriter(spark, tmp_path / "checkin", "user", failures=2)
    kpi_workbook = FlakyWriter(spark, tmp_path / "kpi")
    with pytest.raises(OSError, match="outage"):
        workbooks.refresh_nightly(inputs, NOW, checkin_workbook, kpi_workbook)
    assert kpi_workbook.written == []


def make_post_inputs(spark, post_records, *sheets):
    post_records = [
        {"fetched_at": datetime(2022, 7, 1, hour), **record}
        for hour, record in enumerate(post_records)
    ]
    sheets = [{"file_id": file_id, "body": body} for file_id, body in enumerate(sheets)]
    return {
        "posts": make_input_df(
            spark,
            "posts",
            post_records,
            org="acme",
            email="news@example.com",
            label="Product",
        ),
        "landed_files": make_input_df(
            spark, "landed_files", sheets, org="acme", feed="summary"
        ),
    }


def test_post_refresh_accumulates_summary_months_and_clears_empty_months(
    spark, tmp_path
):
    workbook = Workbook(spark, str(tmp_path))
    sheet = "Label,Target\r\nProduct,many\nOthers,2\nEvent,3\ntoo,wide,line\n"
    post_records = [
        {"post_id": 1, "date_created": date(2022, 6, 30)},
        {"post_id": 2, "date_created": date(2022, 7, 1), "label": None},
    ]

    def refresh(as_of, records, *sheets):
        inputs = make_post_inputs(spark, records, *sheets)
        workbooks.refresh_post_workbook(
            inputs, as_of, workbook, "news@example.com", "https://example.com/p/"
        )
        return collect_sorted_rows(
            workbooks.summary_table(workbook).read(), "label", "cells"
        )

    refresh(date(2022, 7, 1), post_records, sheet)
    expected_summary = [
        ("Event", ["3", "0", "0"]),
        ("Others", ["2", "0", "1"]),
        ("Product", ["many", "1", "0"]),
    ]
    assert (
        refresh(date(2022, 7, 2), post_records, sheet)
        == refresh(date(2022, 7, 2), post_records, sheet)
        == expected_summary
    )

    records_with_withdrawal = [*post_records, {"post_id": 2, "date_created": None}]
    assert refresh(
        date(2022, 7, 3), records_with_withdrawal, sheet, "Label\nOthers\n"
    ) == [("Others", ["0"])]
    assert collect_sorted_rows(
        workbooks.post_tab(workbook).read(), "period", "post_url"
    ) == [("2022-06", "https://example.com/p/1")]
    assert_rows(
        workbook.read("summary_cells"),
        [("acme", 2, 1, "Others", "Actual No Post in July", 0)],
    )


def test_failed_republish_preserves_previous_workbook_until_retry_succeeds(
    spark, tmp_path
):
    post_records = [
        {"post_id": 1, "date_created": date(2022, 4, 1)},
        {"post_id": 2, "date_created": date(2022, 5, 1)},
        {"post_id": 1, "date_created": date(2022, 6, 1), "label": None},
    ]
    inputs = make_post_inputs(spark, post_records)
    workbook = FlakyWriter(spark, tmp_path)

    def republish(hour):
        workbooks.republish_post_workbook(
            inputs, datetime(2022, 7, 1, hour), workbook, "news@example.com"
        )
        summary_df = workbook.read(workbooks.LABEL_SUMMARY_TAB)
        return collect_sorted_rows(
            workbook.read("posts"), "period", "post_id"
        ), collect_sorted_rows(summary_df, "period", "label_group")

    assert republish(2) == (
        [("2022-04", 1), ("2022-05", 2)],
        [("2022-04", "Product"), ("2022-05", "Product")],
    )
    published_files = read_files_recursively(tmp_path)
    workbook.outages.append(workbooks.LABEL_SUMMARY_TAB)
    with pytest.raises(OSError, match="outage"):
        republish(3)
    assert read_files_recursively(tmp_path) == published_files
    assert republish(3) == (
        [("2022-05", 2), ("2022-06", 1)],
        [("2022-05", "Product"), ("2022-06", "Others")],
    )


def test_approx_distinct_updater_counts_are_within_tolerance(spark, tables):
    query = """
        SELECT org, period, count(*) AS row_count, count(DISTINCT owner_id) AS owners
        FROM (SELECT *, unnest([strftime(last_updated_at, '%Y-%m'), 'all']) AS period FROM goals)
        WHERE owner_id IS NOT NULL AND last_updated_at IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        (row["org"], row["period"]): row for row in run_sql(query, tables).to_pylist()
    }
    estimates = collect_sorted_rows(workforce.goal_updaters_approx(spark, tables))
    assert len(estimates) == len(exact_counts)
    for org, period, row_count, owner_count in estimates:
        assert row_count == exact_counts[org, period]["row_count"]
        assert owner_count == pytest.approx(
            exact_counts[org, period]["owners"], rel=0.03, abs=1
        )


def test_approx_quantiles_are_within_tolerance(spark, tables):
    query = f"""
        SELECT org, directorate, list(progress ORDER BY progress) AS ranked
        FROM ({workforce_sql.SCORED_GOALS}) WHERE isfinite(progress) GROUP BY ALL
    """
    values_by_group = {
        (row["org"], row["directorate"]): row["ranked"]
        for row in run_sql(query, tables).to_pylist()
    }
    estimates = collect_records(workforce.goal_progress_quantiles(spark, tables))
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        sorted_values = values_by_group[row["org"], row["directorate"]]
        assert row["row_count"] == (n := len(sorted_values))
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )
