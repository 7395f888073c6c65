"""Tests for readers and parsers. All file contents are synthetic, and many are intentionally malformed."""

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.rows import MissingColumnsError
from tallyhouse.plans import ingest
from tallyhouse.sources import delimited, envelopes, landed, records
from tallyhouse.sources.saved_queries import SavedQueryError, run_for_periods, run_query
from tallyhouse.sources.tables import conform_inputs, conform_to_schema
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    read_table_rows,
    make_input_df,
)


def files(spark, *bodies, **defaults):
    return make_input_df(
        spark,
        "landed_files",
        [{"file_id": i, "body": body} for i, body in enumerate(bodies)],
        **defaults,
    )


def make_query_response(*records):
    return json.dumps({"query_result": {"data": {"rows": records}}})


def test_conform_casts_types_and_rejects_missing_inputs(spark):
    goals = make_input_df(spark, "goals", [{}]).withColumn(
        "target", F.lit(Decimal("2.5"))
    )
    assert collect_sorted_rows(conform_to_schema(goals, "goals"), "target") == [(2.5,)]
    with pytest.raises(
        MissingColumnsError, match="goals lacks required columns: target"
    ):
        conform_to_schema(goals.drop("target"), "goals")
    with pytest.raises(MissingColumnsError, match="employees"):
        conform_inputs({"goals": goals}, ["goals", "employees"])


def test_read_landed_files_assigns_ids_by_modification_time(spark, tmp_path):
    for i, name in enumerate(["zeta/b.csv", "acme/a.csv"]):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(f"é{i}\r\n".encode())
        os.utime(tmp_path / name, (i + 100, i + 100))
    landed_df = landed.read_landed_files(
        spark, str(tmp_path), "summary", org_pattern=r"/(\w+)/[^/]+$"
    )
    assert collect_sorted_rows(
        conform_to_schema(landed_df, "landed_files"), "file_id", "org", "body"
    ) == [
        (1, "zeta", "é0\r\n"),
        (2, "acme", "é1\r\n"),
    ]


def test_audit_envelopes_classifies_responses(spark):
    valid_record = {"Goal ID": 1, "Owner ID": 2, "Due Date": "soon"}
    cases = [
        (
            make_query_response(
                valid_record, {"Goal ID": 1, "Owner ID": None}, 7, None
            ),
            "ok",
            4,
            3,
        ),
        (make_query_response(), "ok", 0, 0),
        (None, "blank", None, None),
        (" \r\n\t", "blank", None, None),
        (make_query_response(valid_record)[:-1], "malformed", None, None),
        (
            make_query_response(valid_record) + make_query_response(),
            "malformed",
            None,
            None,
        ),
        (f"[{make_query_response(valid_record)}]", "malformed", None, None),
        ('{"query_result": "none", "job": {"status": 4}}', "query_failed", None, None),
        (
            '{"query_result": {"data": {"rows": {}}}, "job": {"status": 3}}',
            "no_result",
            None,
            None,
        ),
    ]
    audit_df = envelopes.audit_envelopes(
        files(spark, *[case[0] for case in cases])
    ).drop("org")
    assert_rows(audit_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_load_and_audit_treat_stringified_records_and_trailing_text_as_invalid(spark):
    # Synthetic payloads: records encoded as JSON strings, and trailing text after the JSON document.
    record = {
        "Goal ID": 7,
        "Owner ID": 2,
        "Due Date": "2022-01-02",
        "Goal Name": 'ends, "{ with \\',
    }
    stringified_body = make_query_response(
        json.dumps(record), f"\n{json.dumps([record])}", record
    )
    unicode_escaped_body = (
        make_query_response(json.dumps({"Goal ID": 7}))
        .replace('\\"', "\\u0022")
        .replace('"{', '"\\u007b')
    )
    input_df = files(
        spark,
        stringified_body,
        unicode_escaped_body,
        make_query_response(record) + ',"end of document"] garbage',
    )
    expected_audit = [(0, "ok", 3, 2), (1, "ok", 1, 1), (2, "malformed", None, None)]
    assert_rows(envelopes.audit_envelopes(input_df).drop("org"), expected_audit)
    loaded_df = landed.accepted(envelopes.parse_envelopes(input_df)).select(
        "file_id", "row_no", "goal_id", "goal_name"
    )
    assert_rows(
        loaded_df,
        [
            (0, 0, None, None),
            (0, 1, None, None),
            (0, 2, 7, record["Goal Name"]),
            (1, 0, None, None),
        ],
    )


def test_json_is_parsed_once_and_duplicate_keys_keep_last_value(spark):
    body = make_query_response(0).replace(
        "0", '{"Goal ID": 1, "Goal ID": 2, "Goal Name": {"a": [1]}, "Target": 1e999}'
    )
    parsed_df = envelopes.parse_envelopes(files(spark, body).repartition(1))
    assert collect_sorted_rows(parsed_df, "goal_id", "goal_name", "target") == [
        (2, '{"a":[1]}', None)
    ]
    plan = parsed_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_invalid_values_become_null_and_malformed_files_are_rejected(spark, tmp_path):
    valid_record = {
        "Goal ID": 2**62 + 1,
        "Goal Name": 'a "b"\né',
        "Target": "12.5",
        "Due Date": "2022-01-02",
        "Other": [1],
    }
    invalid_record = {
        "Goal ID": 1.5,
        "Owner ID": 4,
        "Target": "n/a",
        "Current Value": 1e21,
        "Due Date": "2022-13-01",
    }
    parsed_df = envelopes.parse_envelopes(
        files(
            spark,
            make_query_response(valid_record, "text", invalid_record),
            make_query_response(),
            "<html>",
        )
    )
    assert_rows(
        landed.write_validated_rows(parsed_df, str(tmp_path)).drop("org"),
        [
            (0, 0, 2**62 + 1, None, 'a "b"\né', 12.5, None, datetime(2022, 1, 2), None),
            (0, 1, None, None, None, None, None, None, None),
            (0, 2, None, 4, None, None, 1e21, None, None),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/status=rejected")
    assert collect_sorted_rows(rejected_df, "file_id", "problem", "raw_text") == [
        (2, "malformed", "<html>")
    ]


def test_parse_census_separates_valid_and_invalid_lines(spark):
    format_line = "{}, ?, 5, S, 9, M, O, R, G, F, 0, 0, 40, Land, {}".format
    lines = [
        "|preamble",
        format_line(" 7 ", ">50K. "),
        "",
        format_line(8, "<=50K"),
        format_line(-1, ">50K"),
        format_line(9, ">50Kx"),
        "1, 2",
        format_line(10**9, ">50K"),
    ]
    parsed_df = delimited.parse_census(
        files(spark, "\r\n".join(lines) + "\n", None, path="wave.test")
    )
    assert collect_sorted_rows(
        landed.accepted(parsed_df), "line_no", "age", "workclass", "income"
    ) == [
        (2, 7, " ?", 1),
        (4, 8, " ?", 0),
    ]
    assert collect_sorted_rows(
        landed.filter_rejected(parsed_df), "line_no", "raw_text"
    ) == [(n, lines[n - 1]) for n in (5, 6, 7, 8)]


def test_csv_columns_are_resolved_by_header_per_file(spark):
    bodies = [
        'Age,note,"NAME",score\r\n17,"a,b", x ,1.5\r\nn/a,,"",inf\n18,short\n',
        "name,age\nb,3",
        "name,score\nc,1",
        None,
    ]
    column_types = {"name": "string", "age": "int", "score": "double"}
    parsed_df = delimited.parse_headed_csv(
        files(spark, *bodies), column_types, optional={"score"}
    )
    assert_rows(
        landed.accepted(parsed_df),
        [(0, 2, " x ", 17, 1.5), (0, 3, None, None, None), (1, 2, "b", 3, None)],
    )
    assert collect_sorted_rows(
        landed.filter_rejected(parsed_df), "file_id", "line_no", "problem"
    ) == [
        (0, 4, "wrong number of fields"),
        (2, 1, "header lacks age"),
        (3, 1, "header lacks name, age"),
    ]


def test_parses_numeric_matrix_from_landed_files_and_disk(spark, tmp_path):
    body = "1,2,3\n 1e1 ,nan,1\r\n4,5\n,-.5,\n"
    expected = [([10.0, None], 1.0, 1), ([None, -0.5], None, 2)]
    parsed_df = landed.accepted(
        delimited.parse_numeric_matrix(files(spark, body), feature_count=2)
    )
    assert_rows(parsed_df, [(0, 2, *expected[0]), (0, 4, *expected[1])])
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(body)
    assert_rows(
        delimited.read_numeric_matrix(spark, str(tmp_path), feature_count=2),
        expected * 2,
    )


def test_reads_csv_with_and_without_header(spark, tmp_path):
    (tmp_path / "headed.csv").write_text('name,age\n"x ""y""",3\n')
    (tmp_path / "bare.csv").write_text("|1x3 preamble\n39, Clerk\n\n?, Smith\n")
    for schema in (None, "name string, age int"):
        assert_rows(
            records.read_csv(spark, f"{tmp_path}/headed.csv", schema), [('x "y"', 3)]
        )
    headerless_df = delimited.read_headerless_csv(
        spark, f"{tmp_path}/bare.csv", "age int, job string", preamble_prefix="|"
    )
    assert_rows(headerless_df, [(39, " Clerk"), (None, " Smith")])


def test_every_line_is_loaded_or_rejected(spark, tables):
    rejected = collect_sorted_rows(
        ingest.rejected_lines(spark, tables).filter("feed = 'census'"),
        "file_id",
        "line_no",
    )
    loaded = collect_sorted_rows(
        ingest.census_files_load(spark, tables), "file_id", "line_no"
    )
    expected = [
        (file["file_id"], line_no)
        for file in read_table_rows(tables, "landed_files")
        if file["feed"] == "census"
        for line_no, line in enumerate((file["body"] or "").split("\n"), start=1)
        if line.strip() and not (line_no == 1 and file["path"].endswith(".test"))
    ]
    assert rejected and sorted(rejected + loaded) == sorted(expected)


def test_saved_queries_bind_parameters_and_raise_on_failure(spark):
    numbers_df = spark.range(5)
    query = "SELECT id, :tag AS tag FROM {numbers} WHERE id > :least"
    assert_rows(
        run_query(spark, query, {"tag": "' OR 1=1 --", "least": 3}, numbers=numbers_df),
        [(4, "' OR 1=1 --")],
    )
    for invalid_query in (
        query,
        "SELECT nothing FROM {numbers}",
        "SELEKT 1",
        "SELECT * FROM {absent}",
    ):
        with pytest.raises(SavedQueryError):
            run_query(spark, invalid_query, numbers=numbers_df)


def test_period_bounds_are_derived_from_as_of_date(spark):
    assert_rows(
        run_for_periods(
            spark, "SELECT :start_day AS first, :end_day AS last", date(2024, 2, 29)
        ),
        [
            ("to_date", date(2017, 1, 1), date(2024, 2, 29)),
            ("month_to_date", date(2024, 2, 1), date(2024, 2, 29)),
            ("year", date(2024, 1, 1), date(2024, 12, 31)),
        ],
    )
