"""DuckDB SQL equivalents of the workbook job outputs, using their default settings."""

from tallyhouse.plans import workforce_sql as reports

_NUMBERED_KPIS = f"""
    SELECT * FROM (
        SELECT e.org, e.name AS employee_name, e.directorate, g.* EXCLUDE (org, directorate),
               row_number() OVER (PARTITION BY e.org ORDER BY e.user_id, g.goal_id, g.row_id) - 1 AS row_no
        FROM ({reports.KPI_ROSTER}) e LEFT JOIN ({reports.SCORED_GOALS}) g ON g.owner_id = e.user_id)
    WHERE goal_name IS NOT NULL
"""

OBJECTIVE_TAB = f"""
    SELECT DISTINCT org, goal_id, goal_type, owner_name, owner_id, directorate, due_date,
                    capped_status AS status, goal_state
    FROM ({reports.SCORED_GOALS})
"""

KPI_PROGRESS_TABS = f"""
    SELECT org, row_no, if(directorate = 'Board of Management', 'board', 'staff') AS tab, row_id, employee_name,
           directorate, goal_name, if(isfinite(progress), progress, NULL) AS percentage,
           exceed_status AS kpi_status
    FROM ({_NUMBERED_KPIS})
    WHERE directorate IS DISTINCT FROM 'Board of Management' OR kpi_dependency = 'Predefined KPI'
"""

SIMPLE_PROGRESS_TAB = f"""
    SELECT org, row_no, row_id, employee_name, goal_name, monthname(last_updated_at) AS progress_month,
           CASE WHEN gain < 0 THEN 0 WHEN isfinite(gain) THEN gain END AS percentage,
           simple_status AS goal_status, if(month(last_updated_at) = 7, 'Updated', 'Active') AS update_state
    FROM ({_NUMBERED_KPIS})
"""

_NIGHTLY_TABS = {
    ("checkin", "user"): reports.ROSTER_DETAIL,
    ("checkin", "user_raw"): reports.ROSTER_DETAIL,
    ("checkin", "activity"): reports.ACTIVITY_FLAGS,
    ("checkin", "activity_raw"): reports.MONTH_ACTIVITY,
    ("checkin", "objective"): OBJECTIVE_TAB,
    ("checkin", "objective_raw"): reports.GOAL_DETAIL,
    (
        "checkin",
        "review",
    ): f"FROM ({reports.REVIEW_PROGRESS}) WHERE review_period = '2022-Q2'",
    ("kpi", "staff"): f"FROM ({KPI_PROGRESS_TABS}) WHERE tab = 'staff'",
    ("kpi", "board"): f"FROM ({KPI_PROGRESS_TABS}) WHERE tab = 'board'",
    ("kpi", "updated_user"): reports.UPDATED_EMPLOYEES,
    ("kpi", "update_record"): reports.UPDATE_HISTORY,
    ("kpi", "user_data"): reports.UPDATE_FLAGS,
    ("kpi", "one_on_one"): reports.COACHING_ANSWERS,
}

NIGHTLY_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{workbook_name}' AS workbook, '{tab}' AS tab, count(*) AS row_count FROM ({query})"
    for (workbook_name, tab), query in _NIGHTLY_TABS.items()
)

_EMPLOYEE_MONTH_COLUMNS = (
    "nullif(org, ''), nullif(directorate, ''), nullif(name, ''), progress_month"
)
_HEADERS = "'Org', 'Directorate', 'Employee Name', 'Progress Month'"

KPI_SHEETS_AS_STORED = f"""
    WITH kpis AS (
        SELECT e.org, e.directorate, e.name, e.user_id, g.goal_id, g.row_id, g.goal_type, g.goal_name,
               g.kpi_dependency, g.last_updated_at, monthname(g.last_updated_at) AS progress_month,
               if(e.directorate = 'Board of Management', 'board', 'staff') AS tab
        FROM ({reports.KPI_ROSTER}) e JOIN goals g ON g.owner_id = e.user_id WHERE g.goal_name IS NOT NULL),
    sheets (tab, position, org, directorate, employee_name, progress_month, goal_type, goal_name, kpi_dependency) AS (
        SELECT tab, row_number() OVER (PARTITION BY tab ORDER BY org, user_id, goal_id, row_id), {_EMPLOYEE_MONTH_COLUMNS},
               nullif(goal_type, ''), nullif(goal_name, ''), nullif(kpi_dependency, '')
        FROM kpis WHERE tab = 'staff' OR kpi_dependency = 'Predefined KPI'
        UNION ALL
        SELECT 'update_record',
               row_number() OVER (
                   ORDER BY org, max(last_updated_at) DESC, directorate NULLS FIRST, name NULLS FIRST, progress_month),
               {_EMPLOYEE_MONTH_COLUMNS}, NULL, NULL, NULL
        FROM kpis WHERE tab = 'staff' AND progress_month IS NOT NULL GROUP BY org, directorate, name, progress_month
        UNION ALL SELECT unnest(['staff', 'board']), 0, {_HEADERS}, 'KPI Category', 'KPI Name', 'Golongan KPI'
        UNION ALL SELECT 'update_record', 0, {_HEADERS}, NULL, NULL, NULL)
    FROM sheets
"""


def _link_outcomes_sql(link: str) -> str:
    table, column = link.split(".")
    join_condition = (
        f"e.org = t.org AND e.email = t.{column}"
        if column.endswith("email")
        else f"e.user_id = t.{column}"
    )
    return f"""
        SELECT org, '{link}' AS link,
               CASE WHEN {column} IS NULL THEN 'no_key' WHEN known = 0 THEN 'unknown' WHEN listed = 0 THEN 'off_roster'
                    WHEN listed > 1 THEN 'ambiguous' ELSE 'matched' END AS outcome,
               count(*) AS row_count, count(DISTINCT {column}) AS key_count
        FROM (SELECT *, (SELECT count(*) FROM employees e WHERE {join_condition}) AS known,
                     (SELECT count(*) FROM ({reports.ROSTER}) e WHERE {join_condition}) AS listed FROM {table} t)
        GROUP BY ALL
    """


_LINKS = """
    goals.owner_id goal_totals.user_id activity_counts.user_id cycle_answers.reviewee_id employees.superior_id
    review_assignments.reviewee_email review_assignments.reviewer_email
"""

LINK_OUTCOMES = " UNION ALL ".join(map(_link_outcomes_sql, _LINKS.split()))
