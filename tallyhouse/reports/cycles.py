"""Reports on review, one-on-one coaching and feedback cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.labels import case_when, recode
from tallyhouse.operators.aggregates import pivot_mean
from tallyhouse.operators.joins import skew_safe_left_join, skew_safe_lookup
from tallyhouse.operators.rows import split_on_missing
from tallyhouse.reports.people import JOB_PROFILE_COLUMNS

# Display labels for review states, and the states in which a manager review counts as started.
REVIEW_PROGRESS = {"in_progress": "Not Done", "done": "Done", "incomplete": "Not Done"}
STARTED_STATES = ("in_progress", "done")

# The number of rated questions in a feedback cycle.
RATED_QUESTIONS = 11


def review_progress(roster_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return self and manager review progress per employee and cycle, with the manager's directorate.

    Employees are joined on organisation and email. Those without a self review are excluded. Matches are
    not deduplicated, so an employee with two managers appears twice.
    """
    progress = recode("state", REVIEW_PROGRESS)
    reviews_df = assignments_df.withColumnRenamed("reviewee_email", "email")
    join_keys = ["org", "cycle_id", "email"]
    self_reviews_df = reviews_df.filter("review_type = 'self_review'").select(
        *join_keys, "review_period", progress.alias("self_review_progress")
    )
    manager_reviews_df = reviews_df.filter(
        (F.col("review_type") == "manager_review")
        & F.col("state").isin(*STARTED_STATES)
    )
    manager_reviews_df = manager_reviews_df.select(
        *join_keys,
        "reviewer_email",
        "reviewer_name",
        progress.alias("manager_review_progress"),
    )
    directorates_df = roster_df.selectExpr(
        "org", "email AS reviewer_email", "directorate AS reviewer_directorate"
    )
    # Pre-aggregate by directorate so a widely shared email yields few lookup rows; explode the counts after the join.
    directorates_df = directorates_df.groupBy(*directorates_df.columns).agg(
        F.count("*").alias("sharing")
    )
    joined_df = skew_safe_lookup(
        skew_safe_left_join(self_reviews_df, manager_reviews_df, join_keys),
        directorates_df,
        ["org", "reviewer_email"],
    )
    joined_df = joined_df.withColumn(
        "sharing", F.expr("explode(sequence(1, coalesce(sharing, 1)))")
    )
    return roster_df.join(joined_df, ["org", "email"]).selectExpr(
        *"org cycle_id review_period user_id email name".split(),
        "directorate AS reviewee_directorate",
        "department AS reviewee_department",
        *"self_review_progress reviewer_name reviewer_directorate manager_review_progress".split(),
    )


def submission_status(employee_state: ColumnLike, manager_state: ColumnLike) -> Column:
    """Return the submission status of a one-on-one, or null for an unmapped combination of states."""
    employee_col = as_column(employee_state)
    manager_col = F.coalesce(manager_state, F.lit("in_progress"))
    submitted_status = case_when(
        [
            (manager_col == "in_progress", "On Progress"),
            (manager_col == "done", "Complete"),
        ]
    )
    return case_when(
        [
            (employee_col == "in_progress", "Draft"),
            (employee_col == "done", submitted_status),
        ]
    )


def coaching_answers(roster_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Left join each employee's one-on-one answers to the manager's answers to the same question."""
    coaching_df = answers_df.filter("cycle_kind = 'coaching'").withColumnRenamed(
        "reviewee_id", "user_id"
    )
    join_keys = ["cycle_id", "user_id", "question_order"]
    employee_answers_df = coaching_df.filter("phase_type = 'self_review'").selectExpr(
        *join_keys, "question", "answer AS employee_answer", "state AS own_state"
    )
    manager_answers_df = coaching_df.filter("phase_type = 'manager_review'").selectExpr(
        *join_keys, "answer AS manager_answer", "state AS manager_state"
    )
    return roster_df.join(
        skew_safe_left_join(employee_answers_df, manager_answers_df, join_keys),
        "user_id",
    ).select(
        "org",
        "cycle_id",
        *JOB_PROFILE_COLUMNS,
        *"question_order question employee_answer manager_answer".split(),
        submission_status("own_state", "manager_state").alias("submission_status"),
    )


def _filter_feedback(answers_df: DataFrame) -> DataFrame:
    return answers_df.filter("cycle_kind = 'feedback'")


def free_text_feedback(answers_df: DataFrame) -> DataFrame:
    """Return the feedback answers that have no rating."""
    unrated_df, _ = split_on_missing(_filter_feedback(answers_df), "rating")
    return unrated_df.select(
        *"org cycle_id reviewee_id reviewee_email reviewee_name reviewer".split(),
        *"phase_type state question_order question answer".split(),
    )


def feedback_ratings(
    answers_df: DataFrame, num_questions: int = RATED_QUESTIONS
) -> DataFrame:
    """Return every feedback row with its reviewee's mean rating per question in the cycle (``q1``, ``q2``, ...).

    Rows with a null reviewee email or name are excluded from the means.
    """
    feedback_df = _filter_feedback(answers_df)
    reviewee_keys = ["cycle_id", "reviewee_id"]
    _, rated_df = split_on_missing(
        feedback_df.dropna(subset=["reviewee_email", "reviewee_name"]), "rating"
    )
    pivot_columns = {number: f"q{number}" for number in range(1, num_questions + 1)}
    mean_ratings_df = pivot_mean(
        rated_df, reviewee_keys, "question_order", "rating", pivot_columns
    )
    return skew_safe_lookup(feedback_df, mean_ratings_df, reviewee_keys).select(
        "org",
        *reviewee_keys,
        "reviewee_name",
        "reviewee_email",
        "reviewer",
        *pivot_columns.values(),
    )
