"""Tests for column expressions and reporting periods, using hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse import periods
from tallyhouse.functions import arithmetic, arrays, dates, goals, labels, text
from tallyhouse.reports.cycles import submission_status
from tallyhouse.reports.goals import score_goals
from tallyhouse.runtime import create_small_df
from tests.support import collect_sorted_rows, make_input_df

INF, NAN = math.inf, math.nan
NOW = datetime(2022, 7, 15, 22)


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def assert_expression(expression, schema, *cases):
        input_df = create_small_df(
            spark, [(i, *case[:-1]) for i, case in enumerate(cases)], f"i int, {schema}"
        )
        results = (
            input_df.select("i", expression.alias("result"))
            .orderBy("i")
            .toArrow()["result"]
        )
        assert results.to_pylist() == [case[-1] for case in cases]

    return assert_expression


def test_division_by_zero_returns_infinity_or_null(check):
    check(
        arithmetic.ieee_divide("a", "b"),
        "a double, b double",
        (1, 4, 0.25),
        (2, 0, INF),
        (-2, 0, -INF),
        (2, -0.0, INF),
        (0, 0, None),
        (INF, INF, None),
        (NAN, 1, None),
        (1, NAN, None),
        (None, 0, None),
        (1, None, None),
    )


def test_finite_or_null(check):
    check(
        arithmetic.finite_or_null("x"),
        "x double",
        (1.5, 1.5),
        (INF, None),
        (-INF, None),
        (NAN, None),
    )


def test_halves_round_down_and_negatives_clamp_to_zero(check):
    cases = [
        (2.5, 2),
        (3.5, 3),
        (2.51, 3),
        (-0.7, 0),
        (-4.0, 0),
        (25.9, 26),
        (None, None),
    ]
    check(arithmetic.round_half_down("x"), "x double", *cases)


def test_binarize_threshold_is_exclusive(check):
    check(arithmetic.binarize("x"), "x double", (0.75, 0), (0.76, 1), (None, None))


def test_days_between_floors_to_24_hour_intervals(check):
    late = datetime(2022, 3, 13, 1)
    early = datetime(2022, 3, 12, 23)
    microsecond = timedelta(microseconds=1)
    dst_gap_time = datetime(2022, 3, 13, 2, 30)
    check(
        dates.floor_days_between("end", "start"),
        "end timestamp_ntz, start timestamp_ntz",
        (late, early, 0),
        (early, late, -1),
        (early - microsecond, early, -1),
        (early - timedelta(days=2), early, -2),
        (dst_gap_time + timedelta(days=1), dst_gap_time, 1),
        (dst_gap_time + timedelta(days=1) - microsecond, dst_gap_time, 0),
        (None, early, None),
    )


def test_parse_time_accepts_only_three_formats(check):
    check(
        dates.parse_time("t"),
        "t string",
        ("2022-02-03", datetime(2022, 2, 3)),
        ("2022-02-03 04:05:06", datetime(2022, 2, 3, 4, 5, 6)),
        ("2022-02-03T04:05:06.25", datetime(2022, 2, 3, 4, 5, 6, 250000)),
        *[
            (invalid, None)
            for invalid in (
                "2022-02-30",
                "2022",
                "2022-2-3",
                "2022-02-03T04:05:06Z",
                "soon",
                "",
                None,
            )
        ],
    )


def test_week_of_month_and_month_formats(check):
    check(
        dates.week_of_month("d"),
        "d date",
        (date(2021, 8, 1), 1),
        (date(2021, 8, 2), 2),
        (date(2021, 8, 30), 6),
    )
    check(
        dates.month_name("d"), "d date", (date(2021, 9, 30), "September"), (None, None)
    )
    check(
        dates.year_month("t"),
        "t timestamp_ntz",
        (datetime(2021, 12, 31, 23, 59), "2021-12"),
    )


def test_period_includes_entire_last_day(check):
    check(
        dates.in_period("t", periods.month_to_date(NOW)),
        "t timestamp_ntz",
        (datetime(2022, 7, 1), True),
        (datetime(2022, 7, 15, 23, 59, 59, 999999), True),
        (datetime(2022, 7, 16), False),
        (datetime(2022, 6, 30, 23, 59), False),
    )


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        (date(2022, 1, 1), date(2021, 12, 1), date(2021, 12, 31)),
        (date(2022, 1, 2), date(2022, 1, 1), date(2022, 1, 2)),
        (datetime(2024, 3, 1, 22), date(2024, 2, 1), date(2024, 2, 29)),
    ],
)
def test_reporting_month_is_previous_month_on_first_day(as_of, first, last):
    assert periods.reporting_month(as_of) == periods.Period(first, last)


def test_goal_update_status_ignores_year_by_default(check):
    last_july = datetime(2021, 7, 31)
    check(
        goals.goal_update_status("t", NOW),
        "t timestamp_ntz",
        (last_july, "Updated"),
        (None, "Active"),
    )
    check(
        goals.goal_update_status("t", NOW, match_year=True),
        "t timestamp_ntz",
        (last_july, "Active"),
        (NOW, "Updated"),
    )


def test_simple_progress_is_non_negative_or_null(check):
    progress = goals.simple_progress("s", "c", "t")
    check(
        progress,
        "s double, c double, t double",
        (10, 30, 80, 0.25),
        (10, 5, 80, 0),
        (10, 5, 0, 0),
        (1, None, 2, None),
    )


RISK = "At Risk"
BEHIND = "Left Behind"
TRACK = "On Track"
AHEAD = goals.STATUS_AHEAD
NONE = goals.STATUS_UNMEASURED

# (calculation type, start value, current value, target, elapsed days, total days, expected status)
GOAL_CASES = [
    ("more", 0, 25, 100, 120, 240, RISK),
    ("more", 0, 37.5, 100, 120, 240, BEHIND),
    ("more", 0, 50, 100, 120, 240, TRACK),
    (None, 0, 60, 100, 120, 240, AHEAD),
    ("more", 0, 10, 100, 5, 240, AHEAD),
    ("more", 0, 0, 100, 5, 240, NONE),
    ("more", 10, 5, 100, 5, 240, RISK),
    ("more", 10, 20, 10, 120, 240, AHEAD),
    ("more", 0, 50, 100, 10, 0, NONE),
    ("more", 0, 50, 100, -10, 240, RISK),
    ("more", 0, 60, 100, 35, 56, AHEAD),
    ("more", 0, NAN, 100, 120, 240, NONE),
    ("less_is_better", 0, 120, 100, 300, 240, TRACK),
    ("less_is_better", 0, 5, 0, 120, 240, RISK),
]


@pytest.mark.parametrize(
    ("policy", "highest"), [(goals.EXCEED_POLICY, AHEAD), (goals.CAPPED_POLICY, TRACK)]
)
def test_goal_statuses(spark, policy, highest):
    rows = [
        {
            "row_id": row_id,
            "calculation_type": calculation_type,
            "start_value": start,
            "current_value": current,
            "target": target,
            "start_date": NOW - timedelta(days=elapsed_days),
            "due_date": NOW + timedelta(days=total_days - elapsed_days),
        }
        for row_id, (
            calculation_type,
            start,
            current,
            target,
            elapsed_days,
            total_days,
            _,
        ) in enumerate(GOAL_CASES)
    ]
    statuses = collect_sorted_rows(
        score_goals(make_input_df(spark, "goals", rows), NOW, policy),
        "row_id",
        "status",
    )
    assert statuses == [
        (row_id, highest if case[-1] == AHEAD else case[-1])
        for row_id, case in enumerate(GOAL_CASES)
    ]


def test_submission_status(check):
    check(
        submission_status("own", "manager"),
        "own string, manager string",
        ("in_progress", "done", "Draft"),
        ("done", None, "On Progress"),
        ("done", "in_progress", "On Progress"),
        ("done", "done", "Complete"),
        ("done", "incomplete", None),
        (None, "done", None),
    )


def test_labels(check):
    check(
        labels.recode("s", {"a": "b", "b": "a"}),
        "s string",
        ("a", "b"),
        ("b", "a"),
        ("c", "c"),
        (None, None),
    )
    check(
        labels.collapse_other_labels("s", ["a"], "rest"),
        "s string",
        ("a", "a"),
        ("A", "rest"),
        (None, "rest"),
    )
    check(
        labels.binary_label("s", ["y", "y."], ["n"]),
        "s string",
        ("y.", 1),
        ("n", 0),
        ("?", None),
    )


def test_arrays(check):
    check(arrays.argmax("a"), "a array<double>", ([1, 3, 3], 1), ([5], 0))
    check(
        arrays.lookup_class_name("k", ["coat", "bag"]),
        "k int",
        (1, "bag"),
        (2, None),
        (-1, None),
    )
    check(arrays.with_bias("a"), "a array<double>", ([2, 3], [1, 2, 3]))
    check(arrays.scale_pixels("a"), "a array<smallint>", ([0, 255], [0, 1]))
    invalid_cases = [(index, [0, 0, 0]) for index in (3, 9, -1, -7, None)]
    check(
        arrays.one_hot("k", 3), "k int", (0, [1, 0, 0]), (2, [0, 0, 1]), *invalid_cases
    )


def test_fill_template(check):
    link = text.fill_template("https://{org}.example.com/p/{id}")
    check(link, "org string, id long", ("acme", 7, "https://acme.example.com/p/7"))


def test_numbers_are_parsed_strictly(check):
    invalid_cases = [
        (raw, None)
        for raw in (
            "",
            "nan",
            "inf",
            "Infinity",
            "1d",
            "0x1p3",
            "1e999",
            "1 2",
            ".",
            None,
        )
    ]
    check(
        text.parse_number("t"),
        "t string",
        (" -1.5e2 ", -150),
        (".5", 0.5),
        ("+3.", 3),
        *invalid_cases,
    )
    check(
        text.parse_integer("t", "int"),
        "t string",
        ("-12", -12),
        ("12.0", None),
        ("3000000000", None),
        ("", None),
    )


def test_split_csv(check):
    check(
        text.split_csv("line"),
        "line string",
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,b","say ""hi""",""', ["a,b", 'say "hi"', ""]),
        ('5" nail,x', ['5" nail', "x"]),
        ('"' + "long, " * 20_000 + '"', ["long, " * 20_000]),
    )


def test_is_json_object_requires_single_valid_object(check):
    invalid = [
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "[{}]",
        "1",
        '"{"',
        "",
    ]
    check(
        text.is_json_object("t"),
        "t string",
        ("{}", True),
        (' \n{"a": [1]}\n', True),
        *[(t, False) for t in invalid],
    )
