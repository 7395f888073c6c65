"""Tests for the persisted goal status history, using synthetic goals and hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tallyhouse.reports.goal_history import extend_status_history, read_status_history
from tests.support import (
    assert_rows,
    with_injected_failure,
    read_files_recursively,
    make_input_df,
)


def january(day, *time):
    return datetime(2022, 1, day, *time) if time else date(2022, 1, day)


# The schedule spans 24 days, so expected progress increases by 1/24 per day.
GOAL_DEFAULTS = {
    "start_value": 0.0,
    "target": 24.0,
    "start_date": january(1, 0),
    "due_date": january(25, 0),
}
ROWS = [
    {"row_id": 1, "goal_id": 1, "current_value": 2.9, "date_created": january(1, 9)},
    # An update with the same status opens no new span. Updates just after a run's cutoff apply in the next run.
    {
        "row_id": 2,
        "goal_id": 1,
        "current_value": 2.95,
        "last_updated_at": january(5, 22),
    },
    {
        "row_id": 4,
        "goal_id": 1,
        "current_value": 24.0,
        "last_updated_at": january(7, 22, 0, 1),
    },
    {
        "row_id": 3,
        "goal_id": 1,
        "current_value": 0.0,
        "last_updated_at": january(7, 22, 0, 1),
    },
    {"row_id": 5, "goal_id": 2, "last_updated_at": january(9, 22)},
    {"row_id": 6, "goal_id": 3},
]
EXPECTED_SPANS = [
    (1, january(2), january(3), "Exceed Expectation"),
    (1, january(4), january(4), "On Track"),
    (1, january(5), january(6), "Left Behind"),
    (1, january(7), january(7), "At Risk"),
    (1, january(8), january(10), "Exceed Expectation"),
    (2, january(9), january(10), "No Measurement Unit Found"),
]


def test_incremental_runs_extend_history_without_reprocessing_dates(spark, tmp_path):
    goals_df = make_input_df(spark, "goals", ROWS, **GOAL_DEFAULTS)
    history_dir = str(tmp_path)
    assert read_status_history(spark, history_dir).collect() == []
    extend_status_history(goals_df, january(2), january(7), history_dir)
    backfilled_files = read_files_recursively(tmp_path)
    with pytest.raises(PySparkException):
        extend_status_history(
            with_injected_failure(goals_df), january(8), january(8), history_dir
        )
    assert read_files_recursively(tmp_path) == backfilled_files

    # Two nightly runs were missed, and the export no longer has the source rows for the dates already stored.
    extend_status_history(
        goals_df.filter("row_id > 2"), january(10), january(10), history_dir
    )
    assert_rows(read_status_history(spark, history_dir), EXPECTED_SPANS)
    extended_files = read_files_recursively(tmp_path)
    assert all(
        extended_files[name] == content
        for name, content in backfilled_files.items()
        if "closed" in name
    )
    extend_status_history(goals_df, january(10), january(10), history_dir)
    assert read_files_recursively(tmp_path) == extended_files
