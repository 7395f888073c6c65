"""Date and time expressions. Timestamps are timezone-naive, and nothing depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, array_literal, as_column
from tallyhouse.periods import MONTH_NAMES, Period, calendar_month

_ISO_TIME = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd`` with optional time and fractional seconds. Other formats and invalid dates give null."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def floor_days_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Return the number of 24-hour days from start to end, rounded down, so minus two hours gives -1."""
    interval = as_column(end) - as_column(start)
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days.cast("long") - (
        interval < F.make_dt_interval(truncated_days)
    ).cast("long")


def month_name(timestamp: ColumnLike) -> Column:
    """Return the full English month name."""
    return F.element_at(array_literal(MONTH_NAMES, "string"), F.month(timestamp))


def year_month(timestamp: ColumnLike) -> Column:
    """Format the month as ``yyyy-MM``, the naming convention for stored periods."""
    return F.date_format(as_column(timestamp).cast("date"), "yyyy-MM")


def week_of_month(day: ColumnLike) -> Column:
    """Return the calendar week of the month (1 to 6), with weeks starting on Monday."""
    return F.ceil((F.dayofmonth(day) + F.weekday(F.trunc(day, "month"))) / 7).cast(
        "int"
    )


def in_period(timestamp: ColumnLike, period: Period) -> Column:
    """Check whether a date or timestamp is in the period, using a range filter to allow predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= period.first_day) & (timestamp < period.day_after)


def in_month(timestamp: ColumnLike, as_of: date, match_year: bool = False) -> Column:
    """Check whether a timestamp is in the month of ``as_of``, ignoring the year unless ``match_year`` is set."""
    return (
        in_period(timestamp, calendar_month(as_of))
        if match_year
        else F.month(timestamp) == as_of.month
    )
