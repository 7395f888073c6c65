"""Tests for multiline CSV records that span input splits, checked against ``csv.reader``. All files are synthetic."""

import csv
import random
from datetime import date, datetime

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallyhouse.cli import main
from tallyhouse.runtime import create_small_df
from tallyhouse.sinks.text_files import write_csv
from tallyhouse.sources import records
from tallyhouse.sources.landed import accepted, filter_rejected
from tests.support import assert_rows, collect_sorted_rows, settings

TEXT_FRAGMENTS = [
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    '"',
    '""',
    ",",
    '","',
    "\\",
    " ",
    "é",
    "é",
    "😀",
    "7,looks,like a record",
]


def write_file(path, header, rows, line_terminator):
    """Write a CSV file with occasional blank lines and return (record number, line number, record) per data row."""
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        for i, row in enumerate([header, *rows]):
            is_last = i == len(rows)
            csv.writer(
                file,
                lineterminator="" if is_last else line_terminator,
                quoting=csv.QUOTE_STRINGS,
            ).writerow(row)
            file.write(line_terminator * (i % 17 == 5 and not is_last))
    with path.open(newline="\n", encoding="utf-8-sig") as file:
        reader, numbered_records, start_line = csv.reader(file), [], 1
        for record in reader:
            if record:
                numbered_records.append(
                    (len(numbered_records), start_line, dict(zip(header, record)))
                )
            start_line = reader.line_num + 1
    return numbered_records[1:]


def test_multiline_fields_are_preserved_across_splits_and_batches(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    splits = []
    original_split_openings = records._split_openings

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))

    rows = [(i, random_text(), random_text()) for i in range(300)] + [
        (300, "a long\n\ncell" * 500, None)
    ]
    (tmp_path / "deeper").mkdir()
    expected = write_file(tmp_path / "one.csv", ["id", "note", "more"], rows, "\r\n")
    expected += write_file(
        tmp_path / "deeper/two.csv",
        ["more", "note", "id"],
        [row[::-1] for row in rows[::-1]],
        "\n",
    )
    monkeypatch.setattr(
        records,
        "_split_openings",
        lambda lines: splits.append(original_split_openings(lines)) or splits[0],
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, small_split_conf | {"spark.sql.files.openCostInBytes": "0"}):
        loaded_df = accepted(
            records.validate_csv(
                spark, str(tmp_path), "id int, note string, More string"
            )
        ).drop("file")
    assert_rows(
        loaded_df,
        [
            (*pos, int(row["id"]), row["note"] or None, row["more"] or None)
            for *pos, row in expected
        ],
    )
    assert (
        min(
            count
            for _, count in collect_sorted_rows(
                splits[0].groupBy("opens_inside").count()
            )
        )
        >= 3
    )


@hypothesis.settings(deadline=None, max_examples=500)
@hypothesis.given(st.lists(st.text('",a é', max_size=6), min_size=1, max_size=8))
def test_quote_state_matches_sequential_reader(lines):
    quote_states = records._ends_inside_quotes(
        pa.array(lines), np.array([[False], [True]])
    )
    for first_line, ends_in_quotes in zip(["a", '"'], quote_states.tolist()):
        reader = csv.reader(f"{line}\n" for line in [first_line, *lines, "a"])
        record_ends = {reader.line_num for _ in reader}
        assert ends_in_quotes == [
            line_no not in record_ends for line_no in range(2, len(lines) + 2)
        ]


def test_stray_quote_invalidates_only_its_own_record(spark, tmp_path):
    notes = [
        'a 5" nail' if i % 7 == 3 else "tall\n" * (i % 40) + "note" for i in range(200)
    ]
    lines = [
        f"{i},{note}" if '"' in note else f'{i},"{note}"'
        for i, note in enumerate(notes)
    ]
    (tmp_path / "a.csv").write_text("\n".join(["id,note", *lines]))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    with settings(spark, small_split_conf | {"spark.sql.files.openCostInBytes": "0"}):
        validated_df = records.validate_csv(spark, str(tmp_path), "id int, note string")
    valid_rows = [(i + 1, i, note) for i, note in enumerate(notes) if '"' not in note]
    assert (
        collect_sorted_rows(accepted(validated_df), "record_no", "id", "note")
        == valid_rows
    )
    assert collect_sorted_rows(
        filter_rejected(validated_df), "record_no", "problem"
    ) == [(n, "stray quote") for n in range(4, 201, 7)]


def test_malformed_records_and_files_are_rejected(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        'ID,x,note\n1,x,fine\n2,short\n3,x,5" by 7"\nn/a,x,""\n5,x,"never\nclosed\n'
    )
    (tmp_path / "in/b.csv").write_text("note\nno id\n")
    (tmp_path / "in/c.csv").write_text("")
    main(
        [
            "load-csv",
            "--files",
            f"{tmp_path}/in",
            "--schema",
            "id int, note string",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    validated_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(accepted(validated_df), "record_no", "id", "note") == [
        (1, 1, "fine"),
        (4, None, None),
    ]
    expected_errors = [
        (1, "header lacks id"),
        (3, "wrong number of fields"),
        (4, "stray quote"),
        (6, "stray quote"),
    ]
    assert (
        collect_sorted_rows(filter_rejected(validated_df), "line_no", "problem")
        == expected_errors
    )
    with pytest.raises(PySparkException, match=r"on line \d of .*a.csv"):
        records.read_csv(spark, f"{tmp_path}/in/a.csv", "id int").collect()
    with pytest.raises(ValueError, match="quote on line 6"):
        records.read_records(spark, f"{tmp_path}/in/a.csv", max_record_bytes=12)


def test_write_csv_round_trips_with_schema_inference(spark, tmp_path):
    schema = "n int, big bigint, x double, flag boolean, day date, at timestamp_ntz, `the text` string, file string"
    rows = [
        (
            1,
            2**40,
            1.5,
            True,
            date(2022, 1, 2),
            datetime(2022, 3, 13, 2, 30),
            'two\n"lines"',
            None,
        )
    ]
    rows.append((None, 1, -2e-9, False, None, None, "17", None))
    source_df = create_small_df(spark, rows, schema)
    write_csv(source_df, str(tmp_path))
    loaded_df = records.read_csv(spark, str(tmp_path))
    assert loaded_df.dtypes == source_df.dtypes
    assert_rows(loaded_df, rows, tolerance=0)


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(
    st.sampled_from(";\t|^]\\"),
    st.lists(st.text('",a?', max_size=6), min_size=1, max_size=8),
)
def test_quote_state_uses_only_the_configured_delimiter(delimiter, templates):
    lines = [template.replace("?", delimiter) for template in templates]
    (ends_in_quotes,) = records._ends_inside_quotes(
        pa.array(lines), np.array([[False]]), delimiter
    ).tolist()
    reader = csv.reader((f"{line}\n" for line in [*lines, "a"]), delimiter=delimiter)
    record_ends = {reader.line_num for _ in reader}
    assert ends_in_quotes == [
        line_no not in record_ends for line_no in range(1, len(lines) + 1)
    ]


@pytest.mark.parametrize("delimiter", ["\t", "|"], ids=["tab", "bar"])
def test_custom_delimiters_across_splits(spark, tmp_path, delimiter):
    rng = random.Random(1)
    rows = [
        (
            n,
            "1,5",
            "".join(
                rng.choices([*TEXT_FRAGMENTS, delimiter, f'{delimiter}"'], k=1 + n % 5)
            ),
        )
        for n in range(150)
    ]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=delimiter).writerows(
            [("id", "amount", "note"), *rows]
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(records.read_csv(spark, str(tmp_path), delimiter=delimiter), rows)


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "\n", "a", "§"])
def test_invalid_delimiter_is_rejected(spark, tmp_path, delimiter):
    with pytest.raises(ValueError, match="one ASCII character"):
        records.read_csv(spark, str(tmp_path), delimiter=delimiter)
