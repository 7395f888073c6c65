"""Tests of each tab's columns and values, and four full reports, against hand-computed results for a synthetic org.

Strings unused by business rules are set to ``<column> <id>``, so values in the wrong column or row are easy to spot.
"""

import csv
from datetime import date, datetime
from io import StringIO

import pytest

from tallyhouse.plans import posts, workforce
from tallyhouse.plans import workbooks as jobs
from tallyhouse.reports import input_audit, workbooks
from tallyhouse.sinks.workbook import Workbook
from tallyhouse.sources.tables import SCHEMAS, read_tables
from tests.support import assert_rows, make_input_df

NOW = datetime(2022, 7, 15, 22)
BOARD = "Board of Management"
ACME = {"org": "acme"}
MAY = datetime(2022, 5, 2)
JULY = datetime(2022, 7, 3)
LAST_JULY = datetime(2021, 7, 4)


def make_row(table, tag, **values):
    """Build a row whose string columns default to ``<column> <tag>``."""
    column_types = dict(column.split() for column in SCHEMAS[table].split(","))
    return (
        {
            name: f"{name} {tag}" if dtype == "string" else None
            for name, dtype in column_types.items()
        }
        | ACME
        | values
    )


def goal(row_id, owner_id, current_value, updated_at, **values):
    """Build a goal row that is past its due date, with ``current_value`` out of a target of 100."""
    schedule = {
        "start_date": datetime(2022, 1, 1),
        "due_date": datetime(2022, 6, 1),
        "last_updated_at": updated_at,
    }
    measures = {
        "start_value": 0.0,
        "current_value": current_value,
        "target": 100.0,
        "weight": row_id / 10,
    }
    return make_row(
        "goals",
        row_id,
        row_id=row_id,
        goal_id=10 + row_id,
        owner_id=owner_id,
        **schedule,
        **measures,
        **values,
    )


def make_answer(tag, cycle_kind, phase_type, question_order, **values):
    cycle = {
        "cycle_id": 7,
        "cycle_kind": cycle_kind,
        "phase_type": phase_type,
        "question_order": question_order,
        "reviewee_id": 2,
    }
    return make_row("cycle_answers", tag, **{"state": "done"} | cycle | values)


def make_review(tag, review_type, state, **values):
    cycle = {
        "cycle_id": 5,
        "review_period": "2022-Q2",
        "review_type": review_type,
        "state": state,
    }
    return make_row(
        "review_assignments", tag, **cycle, reviewee_email="email 2", **values
    )


def make_post(post_id, created_date, label):
    official_fields = {"email": "comms@acme.example.com", "fetched_at": NOW}
    return make_row(
        "posts",
        post_id,
        post_id=post_id,
        date_created=created_date,
        label=label,
        **official_fields,
    )


CHAIR = make_row("employees", 1, user_id=1, state="active", directorate=BOARD)
LEAD = make_row(
    "employees", 2, user_id=2, state="active", directorate="Sales", superior_id=1
)
CLERK = make_row(
    "employees", 3, user_id=3, state="pending", directorate="Sales", superior_id=2
)
EMPLOYEES = (CHAIR, LEAD, CLERK)
GOALS = (
    goal(1, 1, 100.0, JULY, kpi_dependency="Predefined KPI"),
    goal(2, 2, 25.0, MAY),
    goal(3, 2, 150.0, JULY),
    goal(4, 3, 75.0, LAST_JULY),
)
ACTIVITY = make_row(
    "activity_counts",
    2,
    user_id=2,
    period_start=date(2022, 7, 1),
    create_goal=4,
    review_task=9,
)
RATED_ANSWERS = [
    make_answer(tag, "feedback", "peer_review", 1, rating=rating)
    for tag, rating in (("r", 2.0), ("s", 5.0))
]
UNRATED_ANSWER = make_answer("t", "feedback", "peer_review", 12)
TABLES = {
    "employees": [
        *EMPLOYEES,
        make_row("employees", 4, user_id=4, state="inactive", superior_id=9),
    ],
    "goals": GOALS,
    "activity_counts": [
        ACTIVITY,
        ACTIVITY | {"user_id": 4, "period_start": date(2022, 6, 1)},
    ],
    "goal_totals": [
        make_row(
            "goal_totals",
            2,
            user_id=2,
            period_year=year,
            total_parent_weight=weight,
            total_parent_percentage=achievement,
        )
        for year, weight, achievement in ((2021, 90.0, 60.0), (2022, 80.0, 40.0))
    ],
    "review_assignments": [
        make_review("a", "self_review", "done", reviewer_email=None),
        make_review("b", "manager_review", "in_progress", reviewer_email="email 1"),
    ],
    "cycle_answers": [
        make_answer("own", "coaching", "self_review", 1),
        make_answer("boss", "coaching", "manager_review", 1),
        make_answer("draft", "coaching", "self_review", 2, state="in_progress"),
        make_answer("alone", "coaching", "manager_review", 3),
        *RATED_ANSWERS,
        UNRATED_ANSWER,
    ],
    "posts": [
        make_post(1, date(2022, 1, 5), "Product"),
        make_post(2, date(2022, 1, 6), "Product"),
        make_post(3, MAY.date(), None),
    ],
}

PROFILE_COLUMNS = "user_id external_id name job_title salary_level division department directorate job_role superior"
EXPECTED_COACHING = (
    f"org cycle_id {PROFILE_COLUMNS} question_order question employee_answer manager_answer submission_status",
    [
        LEAD
        | {
            "cycle_id": 7,
            "question_order": order,
            "question": f"question {tag}",
            "submission_status": status,
        }
        | {"employee_answer": f"answer {tag}", "manager_answer": manager_answer}
        for order, tag, manager_answer, status in (
            (1, "own", "answer boss", "Complete"),
            (2, "draft", None, "Draft"),
        )
    ],
)
QUESTION_COLUMNS = [f"q{number}" for number in range(1, 12)]
EXPECTED_RATINGS = (
    f"org cycle_id reviewee_id reviewee_name reviewee_email reviewer {' '.join(QUESTION_COLUMNS)}",
    [
        answer | dict.fromkeys(QUESTION_COLUMNS) | {"q1": 3.5}
        for answer in (*RATED_ANSWERS, UNRATED_ANSWER)
    ],
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("acme")
    for name, rows in TABLES.items():
        make_input_df(spark, name, list(rows)).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return read_tables(spark, folder, *TABLES)


def assert_table(df, expected_columns, expected_rows):
    assert df.columns == expected_columns.split()
    assert_rows(df, [[row[name] for name in df.columns] for row in expected_rows])


def add_name_columns(employee, **values):
    return (
        employee
        | {"employee_name": employee["name"], "manager_name": employee["superior"]}
        | values
    )


def make_expected_kpi_row(goal_index, employee, month, update_state, **values):
    return GOALS[goal_index] | add_name_columns(
        employee,
        row_no=goal_index,
        progress_month=month,
        update_state=update_state,
        **values,
    )


def update(employee, updated_at, rank):
    return add_name_columns(
        employee,
        progress_month=f"{updated_at:%B}",
        last_updated_at=updated_at,
        recency_rank=rank,
    )


def totals(employee, weight, achievement, month, **values):
    month_fields = {"progress_month": month, "mtd_update": int(month == "July")}
    return add_name_columns(
        employee,
        total_weight=weight,
        progress_achievement=achievement,
        **month_fields,
        **values,
    )


def test_checkin_tabs_have_expected_columns_and_rows(spark, inputs, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    workbooks.refresh_checkin_workbook(inputs, NOW, workbook, "2022-Q2")
    assert_table(
        workbook.read("user"),
        "org email user_id name state manager_name directorate department",
        EMPLOYEES,
    )
    assert_table(
        workbook.read("user_raw"),
        """org user_id email name state registered_at first_login_at performance_role job_title manager_position
           manager_name directorate department division salary_level region city""",
        EMPLOYEES,
    )
    expected_activity = [
        employee | {"total_activity": "Aktif" if employee is LEAD else "Tidak Aktif"}
        for employee in EMPLOYEES
    ]
    assert_table(
        workbook.read("activity"), "org user_id total_activity", expected_activity
    )
    assert_table(
        workbook.read("activity_raw"),
        " ".join(["org", "user_id", *list(ACTIVITY)[3:]]),
        [ACTIVITY],
    )
    statuses = ("On Track", "At Risk", "On Track", "Left Behind")
    expected_goals = [
        goal_row | {"status": status} for goal_row, status in zip(GOALS, statuses)
    ]
    summary_columns = "org goal_id goal_type owner_name owner_id directorate due_date status goal_state"
    assert_table(workbook.read("objective"), summary_columns, expected_goals)
    detail_columns = """
        row_id org goal_id goal_name objective_type goal_type weight complexity description target current_value
        metrics label creator_name owner_name owner_email reviewer_name goal_state followers date_created start_date
        due_date completion_date review_date overdue_status recurrence last_activity last_updated_at review_comment
        average_score review_score status
    """
    assert_table(workbook.read("objective_raw"), detail_columns, expected_goals)
    expected_review = (
        2,
        "email 2",
        "name 2",
        "Sales",
        "department 2",
        "Done",
        "reviewer_name b",
        BOARD,
        "Not Done",
    )
    assert_rows(
        workbooks.review_tab(workbook).read(),
        [("acme", 5, *expected_review, "2022-Q2")],
    )


def test_kpi_tabs_have_expected_columns_and_rows(spark, inputs, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    workbooks.refresh_kpi_workbook(inputs, NOW, workbook)
    progress_columns = """
        org row_no row_id external_id employee_name job_title salary_level department division directorate job_role
        goal_type progress_month goal_name kpi_dependency weight percentage kpi_status superior supersuperior
        update_state last_updated_at
    """
    staff_rows = [
        make_expected_kpi_row(
            1,
            LEAD,
            "May",
            "Active",
            percentage=25.0,
            kpi_status="At Risk",
            supersuperior="superior 1",
        ),
        make_expected_kpi_row(
            2,
            LEAD,
            "July",
            "Updated",
            percentage=150.0,
            kpi_status="Exceed Expectation",
            supersuperior="superior 1",
        ),
        make_expected_kpi_row(
            3,
            CLERK,
            "July",
            "Updated",
            percentage=75.0,
            kpi_status="Left Behind",
            supersuperior="superior 2",
        ),
    ]
    assert_table(workbook.read("staff"), progress_columns, staff_rows)
    board_row = make_expected_kpi_row(
        0,
        CHAIR,
        "July",
        "Updated",
        percentage=100.0,
        kpi_status="On Track",
        supersuperior=None,
    )
    assert_table(workbook.read("board"), progress_columns, [board_row])
    updated_users = [
        add_name_columns(LEAD, in_current_year=True),
        add_name_columns(CLERK, in_current_year=False),
    ]
    assert_table(
        workbook.read("updated_user"),
        "org directorate employee_name in_current_year",
        updated_users,
    )
    assert_table(
        workbook.read("update_record"),
        "org directorate employee_name progress_month last_updated_at recency_rank",
        [update(LEAD, JULY, 1), update(LEAD, MAY, 2), update(CLERK, LAST_JULY, 3)],
    )
    assert_table(
        workbook.read("user_data"),
        f"""org {PROFILE_COLUMNS.replace(" name", " employee_name")} supersuperior total_weight progress_achievement
            progress_month mtd_update""",
        [
            totals(CHAIR, None, None, None, supersuperior=None),
            totals(LEAD, 80.0, 40.0, "July", supersuperior="superior 1"),
            totals(CLERK, None, None, "July", supersuperior="superior 2"),
        ],
    )
    assert_table(workbook.read("one_on_one"), *EXPECTED_COACHING)


def test_simple_kpi_tabs_have_expected_columns_and_rows(spark, inputs, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    workbooks.refresh_simple_kpi_workbook(inputs, NOW, workbook)
    assert_table(
        workbook.read("progress"),
        """org row_no row_id employee_name job_title goal_name progress_month weight percentage goal_status
           manager_name update_state last_updated_at""",
        [
            make_expected_kpi_row(
                0, CHAIR, "July", "Updated", percentage=1.0, goal_status="On Track"
            ),
            make_expected_kpi_row(
                1, LEAD, "May", "Active", percentage=0.25, goal_status="At Risk"
            ),
            make_expected_kpi_row(
                2,
                LEAD,
                "July",
                "Updated",
                percentage=1.5,
                goal_status="Exceed Expectation",
            ),
            make_expected_kpi_row(
                3, CLERK, "July", "Updated", percentage=0.75, goal_status="Left Behind"
            ),
        ],
    )
    updated_users = [
        add_name_columns(employee, in_current_year=employee is not CLERK)
        for employee in EMPLOYEES
    ]
    assert_table(
        workbook.read("updated_user"),
        "org directorate employee_name in_current_year",
        updated_users,
    )
    assert_table(
        workbook.read("update_record"),
        "org directorate employee_name progress_month last_updated_at recency_rank",
        [
            update(CHAIR, JULY, 1),
            update(LEAD, JULY, 1),
            update(LEAD, MAY, 3),
            update(CLERK, LAST_JULY, 4),
        ],
    )
    assert_table(
        workbook.read("user_data"),
        f"""org {PROFILE_COLUMNS.replace("superior", "manager_name")} total_weight progress_achievement progress_month
            mtd_update""",
        [
            *[totals(employee, None, None, "July") for employee in (CHAIR, CLERK)],
            *[totals(LEAD, 90.0, 60.0, month) for month in ("May", "July")],
        ],
    )
    assert_table(
        workbook.read("feedback_text"),
        """org cycle_id reviewee_id reviewee_email reviewee_name reviewer phase_type state question_order question
           answer""",
        [UNRATED_ANSWER],
    )
    assert_table(workbook.read("feedback_ratings"), *EXPECTED_RATINGS)


def test_csv_exports_have_expected_headers_and_row_order(spark, folder, tmp_path):
    jobs.kpi_sheet_export(spark, folder, output=str(tmp_path))

    def read_columns(tab, *headers):
        readers = [
            csv.DictReader(StringIO(part_file.read_text()))
            for part_file in sorted(tmp_path.glob(f"kpi/{tab}/*.csv"))
        ]
        return [
            tuple(record[header] for header in headers)
            for reader in readers
            for record in reader
        ]

    assert {tab.name for tab in (tmp_path / "kpi").iterdir()} == set(workbooks.KPI_TABS)
    assert read_columns("staff", "No", "KPI Name") == [
        ("1", "goal_name 2"),
        ("2", "goal_name 3"),
        ("3", "goal_name 4"),
    ]
    assert read_columns("board", "KPI Category", "Golongan KPI") == [
        ("goal_type 1", "Predefined KPI")
    ]
    latest_first = [("name 2", "July"), ("name 2", "May"), ("name 3", "July")]
    assert (
        read_columns("update_record", "Employee Name", "Progress Month") == latest_first
    )
    answers = [("answer own", "answer boss"), ("answer draft", "")]
    assert read_columns("one_on_one", "Jawaban Karyawan", "Jawaban Manager") == answers


def test_input_audit_reports_unmatched_employee_keys(spark, inputs, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    duplicate_email_df = make_input_df(
        spark, "employees", [CLERK | {"user_id": 5, "email": "email 1"}]
    )
    input_audit.audit_inputs(
        inputs | {"employees": inputs["employees"].union(duplicate_email_df)}, workbook
    )
    assert_rows(
        workbook.read("unmatched").drop("org"),
        [
            ("activity_counts.user_id", "off_roster", "4", 1),
            ("employees.superior_id", "no_key", None, 1),
            ("employees.superior_id", "unknown", "9", 1),
            ("review_assignments.reviewer_email", "no_key", None, 1),
            ("review_assignments.reviewer_email", "ambiguous", "email 1", 1),
        ],
    )


def test_reports_end_to_end(spark, folder):
    assert_table(workforce.coaching_submissions(spark, folder), *EXPECTED_COACHING)
    assert_table(workforce.feedback_rating_summary(spark, folder), *EXPECTED_RATINGS)
    expected_scorecard = [
        ("acme", BOARD, 1, 0, 1, 0, 0.0, None),
        ("acme", "Sales", 2, 1, 1, 1, 0.5, 40.0),
    ]
    assert_rows(workforce.directorate_scorecard(spark, folder), expected_scorecard)
    monthly_counts = {
        "Product": [2] + [0] * 11,
        "Culture": [0] * 12,
        "Others": [0] * 4 + [1] + [0] * 7,
    }
    expected_matrix = [
        ("acme", 2022, label, *counts) for label, counts in monthly_counts.items()
    ]
    assert_rows(posts.post_label_month_matrix(spark, folder), expected_matrix)
