"""Tests for workbook tabs, period-partitioned stores, snapshots and text exports."""

import csv
from datetime import date, datetime
from io import StringIO

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tallyhouse.runtime import create_small_df
from tallyhouse.sinks import staging
from tallyhouse.sinks.formats import PARQUET, Csv, TabLayout
from tallyhouse.sinks.periods import PeriodStore
from tallyhouse.sinks.snapshots import Snapshots
from tallyhouse.sinks.text_files import read_raw_csv, write_csv, write_predictions
from tallyhouse.sinks.workbook import IncompleteTabError, Workbook
from tests.support import (
    assert_rows,
    with_injected_failure,
    read_files_recursively,
    settings,
)


def test_csv_tabs_round_trip_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "\ttab",
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
        " padded ",
        "é 😀",
    ]
    texts += ["#hash", "\\N", "x" * 100_000, None]
    rows = [
        (i, text, date(2022, 1, 2), datetime(2022, 3, 13, 2, 30, 0, 123456), 0.1 + 0.2)
        for i, text in enumerate(texts)
    ]
    schema = (
        "post_id long, content string, day date, at timestamp_ntz, kpi_score double"
    )
    headers = {"day": "Date / Day"}
    Workbook(spark, str(tmp_path), Csv(headers)).write(
        "tab", create_small_df(spark, [*rows, (99, "", None, None, None)], schema)
    )
    assert_rows(
        Workbook(spark, str(tmp_path), Csv(headers)).read("tab", schema),
        [*rows, (99, *[None] * 4)],
        tolerance=0,
    )
    assert (
        next((tmp_path / "tab").glob("*.csv"))
        .read_text()
        .startswith("Post ID,Content,Date / Day,At,KPI Score\n")
    )


@pytest.mark.parametrize("tab_format", [PARQUET, Csv()])
def test_publishing_leaves_no_stale_rows(spark, tmp_path, tab_format):
    workbook = Workbook(spark, str(tmp_path), tab_format)
    workbook.publish({"a": spark.range(50), "b": spark.range(3), "c": spark.range(1)})
    workbook.publish({"a": spark.range(1), "b": spark.range(0)})
    assert [workbook.read(tab).count() for tab in "abc"] == [1, 0, 1]


def test_failed_write_leaves_tabs_and_partitions_unchanged(spark, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    df = spark.range(3, numPartitions=1)
    workbook.publish({"broken": df, "whole": df})
    workbook.periodic_tab("months").replace("2022-01", df)
    files_before = read_files_recursively(tmp_path)
    failing_writes = [
        lambda: workbook.publish(
            {"broken": with_injected_failure(df), "whole": spark.range(1), "added": df}
        ),
        lambda: workbook.periodic_tab("months").replace(
            "2022-01", with_injected_failure(df)
        ),
        lambda: workbook.periodic_tab("months").replace_present(
            with_injected_failure(df).selectExpr("id", "'2022-01' AS period")
        ),
    ]
    for write in failing_writes:
        with pytest.raises(PySparkException):
            write()
    assert (
        read_files_recursively(tmp_path) == files_before
        and workbook.read("broken").count() == 3
    )
    with pytest.raises(IncompleteTabError):
        workbook.read("added")


def test_edition_commits_atomically_and_backs_up_replaced_data(spark, tmp_path):
    workbook = Workbook(spark, str(tmp_path))
    months_df = spark.range(2, numPartitions=1).selectExpr(
        "id", "concat('2022-0', id + 1) AS period"
    )
    for tab in ("patched", "rebuilt"):
        workbook.write(tab, months_df, by="period")
    with workbook.edition() as staged_workbook:
        staged_workbook.periodic_tab("patched").replace("2022-02", spark.range(7, 8))
        staged_workbook.write("rebuilt", months_df.filter("id = 1"), by="period")
        assert workbook.read("rebuilt").count() == 2
    assert_rows(workbook.read("patched"), [(0, "2022-01"), (7, "2022-02")])
    assert_rows(workbook.read("rebuilt"), [(1, "2022-02")])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_replaced",
        "patched",
        "rebuilt",
    ]
    assert len(list(tmp_path.glob("_replaced/*/*/period=*"))) == 3


def test_next_publish_recovers_interrupted_commit(spark, tmp_path, monkeypatch):
    workbook = Workbook(spark, str(tmp_path))
    move_calls = []
    original_move = staging._move
    workbook.publish({"a": spark.range(1), "b": spark.range(1)})

    def fail_on_third_move(*args):
        move_calls.append(args)
        if len(move_calls) == 3:
            raise OSError("made-up outage for the test")
        original_move(*args)

    monkeypatch.setattr(staging, "_move", fail_on_third_move)
    with pytest.raises(OSError, match="outage"):
        workbook.publish({"a": spark.range(2), "b": spark.range(2)})
    workbook.publish({})
    assert [workbook.read(tab).count() for tab in "ab"] == [2, 2]


def inject_failure_at_move(monkeypatch, call_number):
    move_calls, original_move = [], staging._move

    def move_or_fail(*args):
        move_calls.append(args)
        if len(move_calls) == call_number:
            raise OSError("made-up outage for the test")
        original_move(*args)

    monkeypatch.setattr(staging, "_move", move_or_fail)


@pytest.mark.parametrize("stop", range(1, 7))
def test_readers_see_consistent_version_when_any_rename_fails(
    spark, tmp_path, monkeypatch, stop
):
    workbook = Workbook(spark, str(tmp_path))
    old_df = spark.range(0, 2, 1, 1)
    new_df = spark.range(7, 8, 1, 1)
    workbook.write("whole", old_df)
    workbook.write(
        "months",
        old_df.selectExpr("id", "concat('2022-Q', id + 1) AS period"),
        by="period",
    )
    inject_failure_at_move(monkeypatch, 2 + stop)
    with pytest.raises(OSError, match="outage"), workbook.edition() as staged_workbook:
        staged_workbook.periodic_tab("months").replace("2022-Q2", new_df)
        staged_workbook.publish({"whole": new_df, "year": new_df})
    reader = Workbook(spark, str(tmp_path))
    files_before = read_files_recursively(tmp_path)
    is_committed = stop > 1
    assert_rows(reader.read("whole"), [(7,)] if is_committed else [(0,), (1,)])
    for months_df in (reader.read("months"), reader.periodic_tab("months").read()):
        assert_rows(months_df, [(0, "2022-Q1"), (7 if is_committed else 1, "2022-Q2")])
    assert (
        not is_committed or reader.read("year").count() == 1
    ) and read_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize(
    ("tab_format", "periods"), [(PARQUET, ["2022-Q2"]), (Csv(), ["2022-Q1", "2022-Q2"])]
)
def test_period_is_readable_when_interrupted_commit_leaves_partition_missing(
    spark, tmp_path, monkeypatch, tab_format, periods
):
    store = PeriodStore(spark, f"{tmp_path}/months", tab_format=tab_format)
    for period in periods:
        store.replace(period, spark.range(0, 1, 1, 1))
    inject_failure_at_move(monkeypatch, 3)
    with pytest.raises(OSError, match="outage"):
        store.replace("2022-Q2", spark.range(7, 8, 1, 1))
    assert_rows(
        store.read("id bigint, period string"),
        [(7 * (period == "2022-Q2"), period) for period in periods],
    )


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "*", "_hidden"])
def test_rejects_path_unsafe_tab_and_period_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name"):
        Workbook(spark, str(tmp_path)).write(name, spark.range(1))
    with pytest.raises(ValueError, match="cannot name"):
        PeriodStore(spark, str(tmp_path)).replace(name, spark.range(1))


def test_unrelated_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
        with pytest.raises(FileExistsError):
            Workbook(spark, str(path.parent)).write(path.name, spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_numeric_period_value_is_read_as_string(spark, tmp_path):
    store = PeriodStore(spark, str(tmp_path))
    store.replace("007", spark.range(1))
    assert_rows(store.read(), [(0, "007")])


@pytest.mark.parametrize(
    ("overwrite_mode", "tab_format"),
    [("static", PARQUET), ("dynamic", PARQUET), ("static", Csv())],
)
def test_period_partitions_are_overwritten_and_cleared_independently(
    spark, tmp_path, overwrite_mode, tab_format
):
    store = PeriodStore(spark, str(tmp_path), tab_format=tab_format)
    schema = "n int, period string"
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}):
        store.replace_present(
            create_small_df(spark, [(n, f"2022-0{n}") for n in (1, 2, 3, 4)], schema)
        )
        store.replace_present(create_small_df(spark, [(20, "2022-02")], schema))
        store.replace("2022-03", create_small_df(spark, [(30, "2022-03")], schema))
        store.replace("2022-04", create_small_df(spark, [], schema))
    assert_rows(store.read(schema), [(1, "2022-01"), (20, "2022-02"), (30, "2022-03")])


def test_failed_snapshot_replace_preserves_previous_version(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path), "id bigint")
    assert store.read().count() == 0
    store.replace(spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(with_injected_failure(store.read()))
    store.replace(store.read().selectExpr("id + 10 AS id"))
    assert_rows(store.read(), [(10,), (11,), (12,)])


def test_layout_sorts_across_files_and_overrides_headers_for_its_tab_only(
    spark, tmp_path
):
    df = spark.range(300).selectExpr(
        "id % 3 AS team", "id AS score", "concat('two\\nlines ', id) AS note"
    )
    workbook = Workbook(spark, str(tmp_path), Csv())
    layout = TabLayout(("team", "-score"), {"score": "Points"})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        workbook.publish({"laid_out": df, "plain": df}, {"laid_out": layout})
    files = [
        list(csv.reader(StringIO(part.read_text())))
        for part in sorted((tmp_path / "laid_out").glob("*.csv"))
    ]
    expected_records = [
        [f"{n % 3}", f"{n}", f"two\nlines {n}"]
        for n in sorted(range(300), key=lambda n: (n % 3, -n))
    ]
    assert len(files) > 1 and {tuple(file[0]) for file in files} == {
        ("Team", "Points", "Note")
    }
    assert [record for file in files for record in file[1:]] == expected_records
    assert (
        next((tmp_path / "plain").glob("*.csv"))
        .read_text()
        .startswith("Team,Score,Note")
    )
    raw_df = read_raw_csv(spark, workbook.path("laid_out"), df.columns)
    assert_rows(
        raw_df,
        [
            (*record, position)
            for position, record in enumerate([files[0][0], *expected_records])
        ],
    )


def test_layout_sorts_rows_within_each_period(spark, tmp_path):
    store = Workbook(spark, str(tmp_path), Csv()).periodic_tab(
        "tab", layout=TabLayout(["-id"])
    )
    store.replace_present(spark.range(40).selectExpr("id", "string(id % 2) AS period"))
    lines = [
        line
        for part in sorted(tmp_path.glob("tab/period=1/*.csv"))
        for line in part.read_text().split()[1:]
    ]
    assert lines == [str(number) for number in range(39, 0, -2)]


def test_write_predictions_never_overwrites_existing_output(spark, tmp_path):
    path = tmp_path / "grades"
    write_predictions(
        create_small_df(spark, [(1001, 12)], "id long, grade int"), str(path)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_predictions(spark.range(5), str(path))
    assert "".join(part.read_text() for part in path.glob("*.csv")) == "1001\t12\n"
