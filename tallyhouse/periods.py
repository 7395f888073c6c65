"""Reporting periods. Jobs take an explicit as-of date and never read the system clock."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Start date for all-time reports.
HISTORY_START = date(2017, 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first_day: date
    last_day: date

    @property
    def day_after(self) -> date:
        return self.last_day + timedelta(days=1)

    @property
    def year_month(self) -> str:
        return f"{self.first_day:%Y-%m}"

    @property
    def month_name(self) -> str:
        return MONTH_NAMES[self.first_day.month - 1]


def _to_date(as_of: date) -> date:
    return date(as_of.year, as_of.month, as_of.day)


def history_to_date(as_of: date, start: date = HISTORY_START) -> Period:
    """Return the period from the start of history through the as-of date."""
    return Period(start, _to_date(as_of))


def month_to_date(as_of: date) -> Period:
    """Return the period from the first of the month through the as-of date."""
    return Period(_to_date(as_of).replace(day=1), _to_date(as_of))


def calendar_month(as_of: date) -> Period:
    """Return the calendar month containing the as-of date."""
    return month_to_date(
        _to_date(as_of).replace(day=calendar.monthrange(as_of.year, as_of.month)[1])
    )


def calendar_year(as_of: date) -> Period:
    """Return the calendar year containing the as-of date."""
    return Period(date(as_of.year, 1, 1), date(as_of.year, 12, 31))


def reporting_month(as_of: date) -> Period:
    """Return the month to date, or the full previous month if ``as_of`` is the first of a month."""
    return month_to_date(as_of - timedelta(days=1) if as_of.day == 1 else as_of)
