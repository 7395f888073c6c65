"""Goal scoring: actual progress, expected progress and the resulting status.

All arithmetic uses doubles and is evaluated in the order written. Division by zero gives infinity rather
than null, so progress on a goal whose schedule has just started counts as ahead of plan, not unmeasurable.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import ieee_divide
from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.dates import in_month
from tallyhouse.functions.labels import case_when

# Number of steps in a schedule. Expected completion increases once per step.
SCHEDULE_STEPS = 24

# (status, inclusive upper bound on pace) pairs, then the statuses for a pace above all bands and for a null pace.
STATUS_BANDS = (("At Risk", 0.5), ("Left Behind", 0.75), ("On Track", 1.0))
STATUS_AHEAD = "Exceed Expectation"
STATUS_UNMEASURED = "No Measurement Unit Found"


def goal_progress(
    calculation_type: ColumnLike,
    start: ColumnLike,
    current: ColumnLike,
    target: ColumnLike,
) -> Column:
    """Return progress as an unclamped percentage. For ``less_is_better`` goals, lower values score higher."""
    start = as_column(start)
    current = as_column(current)
    target = as_column(target)
    less_is_better_pct = (1 + ieee_divide(target - current, F.abs(target))) * 100
    more_is_better_pct = ieee_divide(100 * (current - start), target - start)
    return F.when(
        as_column(calculation_type) == "less_is_better", less_is_better_pct
    ).otherwise(more_is_better_pct)


def simple_progress(
    start: ColumnLike, current: ColumnLike, target: ColumnLike
) -> Column:
    """Return the increase from ``start`` as a fraction of the target, with a lower bound of 0."""
    fraction = ieee_divide(as_column(current) - as_column(start), target)
    return F.when(fraction <= 0, 0.0).otherwise(fraction)


def expected_completion(
    elapsed_days: ColumnLike, total_days: ColumnLike, num_steps: int = SCHEDULE_STEPS
) -> Column:
    """Return the fraction of the schedule covered by completed steps after ``elapsed_days``.

    The result is capped at 1, negative before the start, and null for a zero-length schedule.
    """
    total_days = as_column(total_days)
    step_days = total_days / num_steps
    fraction = F.try_divide(
        F.ceil(F.floor(F.try_divide(elapsed_days, step_days)) * step_days), total_days
    )
    return F.when(fraction > 1, 1.0).otherwise(fraction)


def pace_ratio(
    progress: ColumnLike, expected: ColumnLike, pace_when_ahead: float
) -> Column:
    """Return the ratio of actual to expected progress, replacing values above 1 with ``pace_when_ahead``."""
    pace = ieee_divide(progress, expected)
    return F.when(pace > 1, pace_when_ahead).otherwise(pace)


def goal_status(pace: ColumnLike) -> Column:
    """Map a pace ratio to its status label."""
    pace = as_column(pace)
    bands = [(pace <= upper_bound, status) for status, upper_bound in STATUS_BANDS]
    return case_when([(pace.isNull(), STATUS_UNMEASURED), *bands], default=STATUS_AHEAD)


def goal_update_status(
    last_updated_at: ColumnLike, as_of: date, match_year: bool = False
) -> Column:
    """Return ``Updated`` if the goal was last updated in the month of ``as_of``, otherwise ``Active``."""
    return F.when(in_month(last_updated_at, as_of, match_year), "Updated").otherwise(
        "Active"
    )


@dataclass(frozen=True)
class GoalPolicy:
    """Goal scoring settings for a workbook."""

    pace_when_ahead: float
    fractional: bool = False

    @property
    def full_progress(self) -> int:
        """The progress value of a goal that exactly meets its target."""
        return 1 if self.fractional else 100

    def progress(self) -> Column:
        """Build the progress expression from the columns of the goals table."""
        if self.fractional:
            return simple_progress("start_value", "current_value", "target")
        return goal_progress(
            "calculation_type", "start_value", "current_value", "target"
        )


CAPPED_POLICY = GoalPolicy(pace_when_ahead=1.0)
EXCEED_POLICY = GoalPolicy(pace_when_ahead=1.1)
SIMPLE_POLICY = GoalPolicy(pace_when_ahead=1.1, fractional=True)
