"""DuckDB SQL equivalents of the workforce queries, using the same tables and default parameters."""

ROSTER = "SELECT * FROM employees WHERE state IN ('active', 'pending') AND performance_role IS NOT NULL"
KPI_ROSTER = f"{ROSTER} AND NOT coalesce(contains(name, 'Test'), false)"


def _divide_sql(dividend: str, divisor: str) -> str:
    return f"nullif(CASE WHEN {divisor} = 0 THEN ({dividend}) * 'inf'::DOUBLE ELSE ({dividend}) / ({divisor}) END, 'nan'::DOUBLE)"


def _status_case_sql(ratio: str, ahead_status: str = "Exceed Expectation") -> str:
    return f"""CASE WHEN {ratio} IS NULL THEN 'No Measurement Unit Found' WHEN {ratio} <= 0.5 THEN 'At Risk'
                    WHEN {ratio} <= 0.75 THEN 'Left Behind' WHEN {ratio} <= 1 THEN 'On Track' ELSE '{ahead_status}' END"""


def _scored_goals_sql(goals_relation: str, as_of: str) -> str:
    return f"""
    WITH measured AS (
        SELECT *,
            CASE WHEN calculation_type = 'less_is_better'
                 THEN (1 + {_divide_sql("target - current_value", "abs(target)")}) * 100
                 ELSE {_divide_sql("100 * (current_value - start_value)", "target - start_value")} END AS progress,
            {_divide_sql("current_value - start_value", "target")} AS gain,
            floor((epoch_us({as_of}) - epoch_us(start_date)) / 86400e6) AS elapsed,
            floor((epoch_us(due_date) - epoch_us(start_date)) / 86400e6) AS total
        FROM {goals_relation}),
    stepped AS (
        SELECT *, ceil(floor(elapsed / (nullif(total, 0) / 24)) * (total / 24)) / total AS share FROM measured),
    scheduled AS (SELECT *, CASE WHEN share > 1 THEN 1 ELSE share END AS expected FROM stepped),
    paced AS (
        SELECT *, {_divide_sql("progress", "expected * 100")} AS ratio,
                  {_divide_sql("CASE WHEN gain < 0 THEN 0 ELSE gain END", "expected")} AS simple_ratio
        FROM scheduled)
    SELECT *, {_status_case_sql("ratio")} AS exceed_status, {_status_case_sql("ratio", "On Track")} AS capped_status,
              {_status_case_sql("simple_ratio")} AS simple_status
    FROM paced
    """


SCORED_GOALS = _scored_goals_sql("goals", "TIMESTAMP '2022-07-15 22:00:00'")

_LATEST_ROW_PER_NIGHT = """(
    FROM goals JOIN generate_series(TIMESTAMP '2022-01-01 22:00:00', TIMESTAMP '2022-07-15 22:00:00', INTERVAL 1 DAY)
        AS nights(night) ON coalesce(last_updated_at, date_created) <= night
    QUALIFY row_number() OVER (
        PARTITION BY goal_id, night ORDER BY coalesce(last_updated_at, date_created) DESC, row_id DESC) = 1)
"""

STATUS_SPANS = f"""
    SELECT goal_id, min(night)::DATE AS from_date, max(night)::DATE AS to_date, exceed_status AS status
    FROM (SELECT *, night::DATE - row_number() OVER (PARTITION BY goal_id, exceed_status ORDER BY night)::INT AS run
          FROM ({_scored_goals_sql(_LATEST_ROW_PER_NIGHT, "night")}))
    GROUP BY goal_id, exceed_status, run
"""

_UPDATES = f"""
    SELECT e.org, e.directorate, e.name AS employee_name, g.last_updated_at,
           monthname(g.last_updated_at) AS progress_month
    FROM ({KPI_ROSTER}) e JOIN goals g ON g.owner_id = e.user_id
    WHERE g.goal_name IS NOT NULL AND g.last_updated_at IS NOT NULL
"""
_STAFF_UPDATES = f"{_UPDATES} AND e.directorate IS DISTINCT FROM 'Board of Management'"

ROSTER_DETAIL = f"""
    SELECT org, user_id, email, name, state, registered_at, first_login_at, performance_role, job_title,
           manager_position, manager_name, directorate, department, division, salary_level, region, city
    FROM ({ROSTER})
"""

ACTIVITY_FLAGS = f"""
    SELECT e.org, e.user_id, if(a.user_id IS NULL, 'Tidak Aktif', 'Aktif') AS total_activity
    FROM ({ROSTER}) e LEFT JOIN activity_counts a ON a.user_id = e.user_id AND a.period_start = '2022-07-01'
"""

MONTH_ACTIVITY = """
    SELECT org, user_id, * EXCLUDE (org, user_id, period_start)
    FROM activity_counts WHERE period_start = '2022-07-01'
"""

SKIP_LEVEL_ROSTER = f"""
    WITH people AS ({KPI_ROSTER})
    SELECT e.org, e.user_id, e.external_id, e.name, e.job_title, e.salary_level, e.division, e.department,
           e.directorate, e.job_role, e.superior, m.superior AS supersuperior,
           t.total_parent_weight AS total_weight, t.total_parent_percentage AS progress_achievement
    FROM people e
    LEFT JOIN people m ON m.user_id = e.superior_id
    LEFT JOIN goal_totals t ON t.user_id = e.user_id AND t.period_year = 2022
"""

ADOPTION_SCORECARD = f"""
    WITH people AS (
        SELECT e.org, e.directorate,
            EXISTS (FROM activity_counts a WHERE a.user_id = e.user_id AND period_start = '2022-07-01') AS active,
            EXISTS (FROM goals g WHERE g.owner_id = e.user_id
                    AND strftime(last_updated_at, '%Y-%m') = '2022-07') AS updating,
            EXISTS (FROM review_assignments r WHERE r.org = e.org AND r.reviewee_email = e.email
                    AND review_type = 'self_review' AND r.state = 'done' AND review_period = '2022-Q2') AS reviewed,
            (SELECT total_parent_percentage FROM goal_totals t
             WHERE t.user_id = e.user_id AND period_year = 2022) AS achievement
        FROM ({ROSTER}) e)
    SELECT org, directorate, count(*) AS headcount, count(*) FILTER (active) AS active_users,
           count(*) FILTER (updating) AS updating_users, count(*) FILTER (reviewed) AS self_reviewed_users,
           avg(active::INT) AS active_share, avg(achievement) FILTER (isfinite(achievement)) AS mean_achievement
    FROM people GROUP BY org, directorate
"""

REPORTING_CHAINS = """
    WITH RECURSIVE chain(user_id, top_id, depth) AS (
        SELECT user_id, user_id, 0 FROM employees
        WHERE superior_id IS NULL OR superior_id = user_id OR superior_id NOT IN (SELECT user_id FROM employees)
        UNION ALL
        SELECT e.user_id, c.top_id, c.depth + 1
        FROM chain c JOIN employees e ON e.superior_id = c.user_id AND e.user_id != c.user_id)
    SELECT user_id, org, top_id, depth, top_id IS NULL AS looped FROM employees LEFT JOIN chain USING (user_id)
"""

TEAM_TOTALS = """
    WITH RECURSIVE leads(member, manager) AS (
        SELECT user_id, superior_id FROM employees
        UNION
        SELECT l.member, e.superior_id FROM leads l JOIN employees e ON e.user_id = l.manager),
    members AS (
        SELECT user_id AS member, superior_id,
            EXISTS (FROM activity_counts a WHERE a.user_id = e.user_id AND period_start = '2022-07-01') AS active,
            (SELECT count(DISTINCT goal_id) FROM goals WHERE owner_id = e.user_id) AS owned
        FROM employees e)
    SELECT manager AS user_id, count(*) FILTER (superior_id = manager) AS direct_reports, count(*) AS team_size,
           count(*) FILTER (active) AS active_members, sum(owned)::BIGINT AS team_goals
    FROM leads JOIN members USING (member)
    WHERE member != manager AND manager IN (SELECT user_id FROM employees)
    GROUP BY manager
"""

PACE_SCORES = f"""
    SELECT row_id, goal_id, if(isfinite(progress), progress, NULL) AS progress, elapsed::BIGINT AS elapsed,
           total::BIGINT AS total, expected,
           CASE WHEN ratio > 1 THEN 1.1 WHEN isfinite(ratio) THEN ratio END AS pace, exceed_status AS status
    FROM ({SCORED_GOALS})
"""

GOAL_DETAIL = f"""
    SELECT row_id, org, goal_id, goal_name, objective_type, goal_type, weight, complexity, description, target,
           current_value, metrics, label, creator_name, owner_name, owner_email, reviewer_name, goal_state,
           followers, date_created, start_date, due_date, completion_date, review_date, overdue_status,
           recurrence, last_activity, last_updated_at, review_comment, average_score, review_score,
           capped_status AS status
    FROM ({SCORED_GOALS})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY org, goal_id, goal_type, owner_name, owner_email, owner_id,
                                                    directorate, due_date, goal_state, capped_status)
"""

STATUS_BY_DIRECTORATE = f"""
    SELECT e.org, e.directorate, g.exceed_status AS status, count(*) AS goal_count,
           count(*) / sum(count(*)) OVER (PARTITION BY e.org, e.directorate) AS goal_share
    FROM ({SCORED_GOALS}) g JOIN ({ROSTER}) e ON e.user_id = g.owner_id
    WHERE g.row_id IN (SELECT min(row_id) FROM goals GROUP BY goal_id)
    GROUP BY e.org, e.directorate, g.exceed_status
"""

POLICY_COMPARISON = f"""
    SELECT org, capped_status, exceed_status, simple_status, count(*) AS row_count
    FROM ({SCORED_GOALS}) GROUP BY ALL
"""

UPDATED_GOALS_BY_PERIOD = """
    SELECT period, org, start_day, end_day, count(*) AS row_count, count(DISTINCT goal_id) AS goal_count,
           count(DISTINCT owner_id) AS owner_count
    FROM (VALUES ('to_date', DATE '2017-01-01', DATE '2022-07-15'),
                 ('month_to_date', DATE '2022-07-01', DATE '2022-07-15'),
                 ('year', DATE '2022-01-01', DATE '2022-12-31')) periods(period, start_day, end_day)
    JOIN goals ON last_updated_at::DATE BETWEEN start_day AND end_day
    GROUP BY ALL
"""

UPDATED_EMPLOYEES = f"""
    SELECT org, directorate, employee_name, bool_or(year(last_updated_at) = 2022) AS in_current_year
    FROM ({_STAFF_UPDATES}) WHERE progress_month = 'July' GROUP BY ALL
"""

UPDATE_HISTORY = f"""
    SELECT *, rank() OVER (PARTITION BY org ORDER BY last_updated_at DESC) AS recency_rank
    FROM (SELECT org, directorate, employee_name, progress_month, max(last_updated_at) AS last_updated_at
          FROM ({_STAFF_UPDATES}) GROUP BY ALL)
"""

UPDATE_FLAGS = f"""
    SELECT e.org, e.user_id, e.name AS employee_name, e.directorate,
           if(u.org IS NULL, NULL, 'July') AS progress_month, (u.org IS NOT NULL)::INT AS mtd_update
    FROM ({KPI_ROSTER}) e LEFT JOIN ({UPDATED_EMPLOYEES}) u ON u.org = e.org AND u.employee_name = e.name
"""

UPDATE_FLAGS_BY_ID = f"""
    WITH july AS (
        SELECT e.user_id, e.org, e.name, year(g.last_updated_at) AS year
        FROM ({KPI_ROSTER}) e JOIN goals g ON g.owner_id = e.user_id
        WHERE g.goal_name IS NOT NULL AND month(g.last_updated_at) = 7
          AND e.directorate IS DISTINCT FROM 'Board of Management'),
    flags AS (
        SELECT org, user_id, name AS employee_name, directorate,
               EXISTS (FROM july j WHERE j.user_id = e.user_id AND year = 2022)::INT AS mtd_update,
               EXISTS (FROM july j WHERE j.org = e.org AND j.name = e.name)::INT AS mtd_update_by_name
        FROM ({KPI_ROSTER}) e)
    SELECT *, CASE WHEN mtd_update = mtd_update_by_name THEN NULL WHEN mtd_update = 1 THEN 'no_name'
                   WHEN user_id IN (SELECT user_id FROM july) THEN 'other_year' ELSE 'namesake' END AS difference
    FROM flags
"""

UPDATE_MONTHS = f"""
    SELECT e.org, e.user_id, e.name, e.superior AS manager_name, t.total_parent_weight AS total_weight,
           t.total_parent_percentage AS progress_achievement, u.progress_month,
           (u.progress_month IS NOT DISTINCT FROM 'July')::INT AS mtd_update
    FROM ({KPI_ROSTER}) e
    LEFT JOIN goal_totals t ON t.user_id = e.user_id AND t.period_year = 2021
    LEFT JOIN (SELECT DISTINCT org, directorate, employee_name, progress_month FROM ({_UPDATES})) u
           ON u.org = e.org AND u.employee_name = e.name
"""

REVIEW_PROGRESS = f"""
    WITH people AS ({ROSTER}),
    reviews AS (
        SELECT *, CASE WHEN state = 'done' THEN 'Done' WHEN state IN ('in_progress', 'incomplete') THEN 'Not Done'
                       ELSE state END AS progress
        FROM review_assignments)
    SELECT e.org, s.cycle_id, s.review_period, e.user_id, e.email, e.name, e.directorate AS reviewee_directorate,
           e.department AS reviewee_department, s.progress AS self_review_progress, m.reviewer_name,
           r.directorate AS reviewer_directorate, m.progress AS manager_review_progress
    FROM people e
    JOIN reviews s ON s.org = e.org AND s.reviewee_email = e.email AND s.review_type = 'self_review'
    LEFT JOIN reviews m ON m.org = s.org AND m.cycle_id = s.cycle_id AND m.reviewee_email = s.reviewee_email
                       AND m.review_type = 'manager_review' AND m.state IN ('in_progress', 'done')
    LEFT JOIN people r ON r.org = e.org AND r.email = m.reviewer_email
"""

COACHING_ANSWERS = f"""
    WITH coaching AS (FROM cycle_answers WHERE cycle_kind = 'coaching')
    SELECT e.org, s.cycle_id, e.user_id, e.external_id, e.name, e.job_title, e.salary_level, e.division,
           e.department, e.directorate, e.job_role, e.superior, s.question_order, s.question,
           s.answer AS employee_answer, m.answer AS manager_answer,
           CASE WHEN s.state = 'in_progress' THEN 'Draft'
                WHEN s.state = 'done' AND (m.state IS NULL OR m.state = 'in_progress') THEN 'On Progress'
                WHEN s.state = 'done' AND m.state = 'done' THEN 'Complete' END AS submission_status
    FROM ({KPI_ROSTER}) e
    JOIN coaching s ON s.reviewee_id = e.user_id AND s.phase_type = 'self_review'
    LEFT JOIN coaching m ON m.cycle_id = s.cycle_id AND m.reviewee_id = s.reviewee_id
                        AND m.question_order = s.question_order AND m.phase_type = 'manager_review'
"""

FREE_TEXT_FEEDBACK = """
    SELECT org, cycle_id, reviewee_id, reviewee_email, reviewee_name, reviewer, phase_type, state,
           question_order, question, answer
    FROM cycle_answers WHERE cycle_kind = 'feedback' AND (rating IS NULL OR isnan(rating))
"""

_QUESTION_MEANS = ", ".join(
    f"avg(if(question_order = {k}, counted, NULL)) OVER reviewee AS q{k}"
    for k in range(1, 12)
)

FEEDBACK_RATINGS = f"""
    SELECT org, cycle_id, reviewee_id, reviewee_name, reviewee_email, reviewer, {_QUESTION_MEANS}
    FROM (SELECT *, if(isnan(rating) OR reviewee_email IS NULL OR reviewee_name IS NULL, NULL, rating) AS counted
          FROM cycle_answers WHERE cycle_kind = 'feedback')
    WINDOW reviewee AS (PARTITION BY cycle_id, reviewee_id)
"""
