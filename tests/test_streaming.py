"""Tests for streaming jobs with late, duplicate and updated rows, restarts and replayed micro-batches."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import round_half_down
from tallyhouse.functions.dates import year_month
from tallyhouse.operators.aggregates import bucket_counts
from tallyhouse.plans import ingest, regression
from tallyhouse.reports.people import kpi_roster
from tallyhouse.reports.posts import NAMED_LABELS, number_posts, official_posts
from tallyhouse.runtime import new_checkpoint_path, create_small_df
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import goals, grades, ledger, posts
from tallyhouse.streaming.batches import read_parquet_stream
from tallyhouse.streaming.stores import StreamTable, rewrite_partitions
from tests.ledger_rules import generate_random_log, replay
from tests.support import (
    assert_rows,
    read_files_recursively,
    collect_sorted_rows,
    settings,
    read_table_rows,
    make_input_df,
)


class StreamingJobHarness:
    """Writes input files one at a time and runs a streaming job until all available input is processed."""

    def __init__(self, spark, root, table, start):
        self.spark = spark
        self.root = root
        self.table = table
        self.start = start
        self.folder = str(root / "job")

    def land(self, rows, **defaults):
        batch_df = make_input_df(self.spark, self.table, rows, **defaults).coalesce(1)
        batch_df.write.mode("append").parquet(str(self.root / "inbox"))

    def deliver(self, rows, **defaults):
        self.land(rows, **defaults)
        self._catch_up()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a failure between its writes and its checkpoint commit."""
        commits_dir = self.root / "job" / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self._catch_up()

    def _catch_up(self):
        stream = read_parquet_stream(
            self.spark, str(self.root / "inbox"), self.table, files_per_batch=1
        )
        assert self.start(stream, self.folder).awaitTermination(300)


def make_post_fetch(post_id, fetch_day, created_date, **overrides):
    return {
        "post_id": post_id,
        "fetched_at": datetime(2022, 7, fetch_day),
        "date_created": created_date,
        **overrides,
    }


OFFICIAL_POST_FIELDS = {
    "org": "acme",
    "email": "comms@acme.example.com",
    "label": "Product",
}
APRIL = date(2022, 4, 5)
MAY = date(2022, 5, 5)
JUNE = date(2022, 6, 6)


def test_listings_handle_late_stale_moved_and_removed_posts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "posts", posts.start_post_listings)
    assert posts.read_post_listings(spark, harness.folder).count() == 0
    harness.deliver(
        [
            make_post_fetch(5, 2, JUNE, views=50),
            make_post_fetch(7, 1, MAY),
            make_post_fetch(8, 1, JUNE),
            make_post_fetch(9, 1, APRIL),
        ],
        **OFFICIAL_POST_FIELDS,
    )
    april_files = read_files_recursively(tmp_path / "job/listings/period=2022-04")
    harness.deliver(
        [
            make_post_fetch(3, 1, JUNE),
            make_post_fetch(3, 1, JUNE),
            make_post_fetch(5, 1, JUNE, views=1),
            make_post_fetch(7, 3, JUNE),
            make_post_fetch(8, 3, JUNE, email=None),
        ],
        **OFFICIAL_POST_FIELDS,
    )
    harness.repeat_last_batch()
    assert collect_sorted_rows(
        posts.read_post_listings(spark, harness.folder),
        "period",
        "row_no",
        "post_id",
        "views",
    ) == [
        ("2022-04", 1, 9, None),
        ("2022-06", 1, 3, None),
        ("2022-06", 2, 5, 50),
        ("2022-06", 3, 7, None),
    ]
    assert (
        april_files
        and read_files_recursively(tmp_path / "job/listings/period=2022-04")
        == april_files
    )


def test_relabelled_post_is_counted_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "posts", posts.start_label_counts)
    harness.deliver([make_post_fetch(4, 1, None)], **OFFICIAL_POST_FIELDS)
    harness.deliver(
        [
            make_post_fetch(1, 1, JUNE),
            make_post_fetch(2, 1, JUNE, label=None),
            make_post_fetch(3, 1, MAY),
        ],
        **OFFICIAL_POST_FIELDS,
    )
    harness.deliver(
        [make_post_fetch(1, 2, JUNE, label="Culture"), make_post_fetch(3, 2, None)],
        **OFFICIAL_POST_FIELDS,
    )
    assert_rows(
        posts.read_label_counts(spark, harness.folder), [("acme", "2022-06", 0, 1, 1)]
    )


def test_goal_is_counted_once_per_month_across_batches(spark, tmp_path):
    employee_rows = [{"user_id": 1}, {"user_id": 2, "name": "Test Account"}]
    employees = make_input_df(
        spark,
        "employees",
        employee_rows,
        org="acme",
        state="active",
        performance_role="member",
    )
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "goals",
        lambda stream, job_dir: goals.start_update_record(stream, employees, job_dir),
    )
    june_start = datetime(2022, 6, 1)
    june_end = datetime(2022, 6, 30, 23)
    july_start = datetime(2022, 7, 1)
    harness.deliver(
        [{"last_updated_at": june_end}, {"last_updated_at": june_end, "owner_id": 2}],
        goal_id=1,
        owner_id=1,
        goal_name="g",
    )
    updates = [
        {"goal_id": goal_id, "last_updated_at": updated_at}
        for goal_id, updated_at in (
            (1, june_start),
            (2, june_start),
            (1, july_start),
            (3, None),
        )
    ]
    harness.deliver(updates, owner_id=1, goal_name="g")
    harness.repeat_last_batch()
    expected = [
        (1, "2022-06", "acme", None, 2, june_end),
        (1, "2022-07", "acme", None, 1, july_start),
    ]
    assert_rows(goals.read_update_record(spark, harness.folder), expected)


def make_export_record(file_id, *records):
    return {
        "file_id": file_id,
        "body": json.dumps({"query_result": {"data": {"rows": records}}}),
    }


def test_upsert_keeps_full_record_from_latest_file_regardless_of_arrival_order(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, "landed_files", goals.start_goal_upserts
    )
    newer_export = make_export_record(
        5,
        {"Goal ID": 1, "Target": 1},
        {"Goal ID": 1, "Owner ID": 9},
        {"Goal ID": "none"},
    )
    harness.deliver(
        [newer_export, make_export_record(1, {"Goal ID": 2, "Target": 2})],
        feed="goal_export",
    )
    # The second file simulates a truncated download.
    late_exports = [
        make_export_record(3, {"Goal ID": 1, "Target": 7}, {"Goal ID": 2, "Target": 8}),
        {"file_id": 6, "body": '{"query_'},
    ]
    harness.deliver(
        [*late_exports, {"file_id": 7, "feed": "census"}], feed="goal_export"
    )
    harness.repeat_last_batch()
    current_df = goals.read_current_goals(spark, harness.folder)
    assert collect_sorted_rows(
        current_df, "goal_id", "file_id", "owner_id", "target"
    ) == [(1, 5, 9, None), (2, 3, None, 8)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{harness.folder}/set_aside"), "file_id", "problem"
    ) == [(6, "malformed")]


@pytest.mark.parametrize("arrival", ["shuffled", "nearly in order"])
def test_holdings_match_replay_of_contiguous_calls_after_each_batch(
    spark, tmp_path, arrival
):
    log = generate_random_log(seed=2, companies=25, calls=90)
    if arrival == "nearly in order":
        log = [
            call
            for _, call in sorted(
                enumerate(log), key=lambda item: item[1]["seq"] + item[0] % 9
            )
        ]
    harness = StreamingJobHarness(
        spark, tmp_path, "ledger_calls", ledger.start_holdings
    )
    batch_size = len(log) // 3 + 1
    for end in (batch_size, 2 * batch_size, 3 * batch_size):
        harness.deliver(log[max(end - batch_size - 20, 0) : end])
        if end == 2 * batch_size:
            harness.repeat_last_batch()
        expected = replay(log[:end], stop_at_gaps=True).holdings
        assert_rows(ledger.read_holdings(spark, harness.folder), expected)
    assert expected


def corrupt_files(base_dir, pattern):
    """Overwrite matching Parquet files with invalid bytes so that any job reading them fails."""
    files = list(base_dir.glob(f"{pattern}/*.parquet"))
    for file in files:
        file.write_bytes(b"rubbish")
    return files


def are_still_corrupted(files):
    return files and all(file.read_bytes() == b"rubbish" for file in files)


def test_batches_do_not_read_or_rewrite_unaffected_month_partitions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "posts", posts.start_label_counts)
    checkpoint_dir = new_checkpoint_path(spark, "any")
    checkpoint_dir = Path(checkpoint_dir.removeprefix("file:")).parent
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        harness.deliver(
            [
                make_post_fetch(-2, 1, APRIL),
                make_post_fetch(-1, 1, MAY),
                make_post_fetch(0, 1, JUNE),
            ],
            **OFFICIAL_POST_FIELDS,
        )
        corrupted_files = corrupt_files(tmp_path, "job/*/period=2022-0[45]")
        checkpoint_count = len(list(checkpoint_dir.iterdir()))
        data_file_count = len(list(tmp_path.glob("job/**/period=*/*.parquet")))
        for i in range(20):
            write_batch = harness.deliver if i == 19 else harness.land
            write_batch(
                [
                    make_post_fetch(i + 1, 1, JUNE),
                    make_post_fetch(i, 2, JUNE, label="Culture"),
                ],
                **OFFICIAL_POST_FIELDS,
            )
    june_df = posts.read_label_counts(spark, harness.folder).filter(
        "period = '2022-06'"
    )
    assert_rows(june_df, [("acme", "2022-06", 1, 20, 0)])
    assert are_still_corrupted(corrupted_files)
    assert (
        len(list(tmp_path.glob("job/**/period=*/*.parquet"))),
        len(list(checkpoint_dir.iterdir())),
    ) == (data_file_count, checkpoint_count)


def make_initial_company_calls(company_id):
    """Build synthetic calls through a company's first share issue, plus one left pending by a sequence gap."""
    charter = {
        "board_members": ["0xa"],
        "system_address": "0xa",
        "origin_token_count": Decimal(5),
    }
    call_names = {
        0: "deploy",
        1: "propose",
        2: "confirm",
        3: "issue",
        4: "set_approval",
        9: "propose",
    }
    common_fields = {
        "company_id": company_id,
        "sender": "0xa",
        "to_address": "0xb",
        "approved": True,
        "charter": charter,
    }
    return [
        {
            "seq": seq,
            "call_name": name,
            "proposal_no": 1,
            "token_no": 0,
            **common_fields,
        }
        for seq, name in call_names.items()
    ]


def test_ledger_batch_skips_unaffected_buckets_and_preserves_bucket_count(
    spark, tmp_path
):
    requested_bucket_counts = iter([1_000, 1])

    def start(stream, job_dir):
        return ledger.start_holdings(
            stream, job_dir, buckets=next(requested_bucket_counts)
        )

    harness = StreamingJobHarness(spark, tmp_path, "ledger_calls", start)
    harness.deliver(make_initial_company_calls(1))
    corrupted_files = corrupt_files(tmp_path, "job/*/bucket=*")
    harness.deliver(make_initial_company_calls(2))
    assert len(corrupted_files) == len(ledger.STATE_SCHEMAS) and are_still_corrupted(
        corrupted_files
    )
    (new_file,) = set(tmp_path.glob("job/balances/bucket=*-of-1000/*.parquet")) - set(
        corrupted_files
    )
    assert_rows(spark.read.parquet(str(new_file)), [(2, 0, "0xa", Decimal(5))])


def test_retry_of_interrupted_partition_overwrite_is_idempotent(spark, tmp_path):
    table = StreamTable(spark, f"{tmp_path}/totals", "total int, period string")
    rewrite_partitions(
        [table],
        ["a", "b"],
        0,
        lambda _: [create_small_df(spark, [(1, "a"), (1, "b")], table.schema)],
    )

    def add_ten(existing_df):
        return [
            existing_df.filter("period = 'a'").withColumn("total", F.col("total") + 10)
        ]

    rewrite_partitions([table], ["a", "b"], 1, add_ten)
    assert corrupt_files(tmp_path, "totals/period=a")
    rewrite_partitions([table], ["a", "b"], 1, add_ten)
    assert_rows(table.read(), [(11, "a")])


def run_stream_in_two_batches(spark, data_dir, tmp_path, table, start):
    """Stream a full sample table, split randomly into two micro-batches, and return the job directory."""
    read_table(spark, data_dir, table).repartition(2).write.parquet(f"{tmp_path}/inbox")
    assert start(
        read_parquet_stream(spark, f"{tmp_path}/inbox", table, 1), f"{tmp_path}/job"
    ).awaitTermination(300)
    return f"{tmp_path}/job"


def test_streaming_posts_match_batch_reports(spark, rough_dir, tmp_path):
    official_df = official_posts(read_table(spark, rough_dir, "posts"))
    job_dir = run_stream_in_two_batches(
        spark, rough_dir, tmp_path / "listings", "posts", posts.start_post_listings
    )
    listings_df = posts.read_post_listings(spark, job_dir)
    assert_rows(
        listings_df,
        collect_sorted_rows(number_posts(official_df), *listings_df.columns),
    )
    job_dir = run_stream_in_two_batches(
        spark, rough_dir, tmp_path / "counts", "posts", posts.start_label_counts
    )
    expected_counts_df = bucket_counts(
        official_df, "label", NAMED_LABELS, "other", by=["org", "period"]
    )
    assert_rows(
        posts.read_label_counts(spark, job_dir), collect_sorted_rows(expected_counts_df)
    )


def test_streaming_update_record_matches_batch_aggregation(spark, rough_dir, tmp_path):
    employees = read_table(spark, rough_dir, "employees")

    def start(stream, job_dir):
        return goals.start_update_record(stream, employees, job_dir)

    updates_df = read_table(spark, rough_dir, "goals").dropna(
        subset=["goal_name", "last_updated_at"]
    )
    expected_df = (
        kpi_roster(employees)
        .join(
            updates_df.selectExpr("owner_id AS user_id", "goal_id", "last_updated_at"),
            "user_id",
        )
        .groupBy("user_id", year_month("last_updated_at"), "org", "directorate")
        .agg(F.countDistinct("goal_id"), F.max("last_updated_at"))
    )
    job_dir = run_stream_in_two_batches(spark, rough_dir, tmp_path, "goals", start)
    assert_rows(
        goals.read_update_record(spark, job_dir), collect_sorted_rows(expected_df)
    )


def test_streaming_goals_match_latest_records_from_batch_load(
    spark, rough_dir, tmp_path
):
    current_df = goals.read_current_goals(
        spark,
        run_stream_in_two_batches(
            spark, rough_dir, tmp_path, "landed_files", goals.start_goal_upserts
        ),
    )
    batch_rows = collect_sorted_rows(
        ingest.result_envelope_load(spark, rough_dir).dropna(subset="goal_id"),
        *current_df.columns,
    )
    assert_rows(
        current_df,
        {row[0]: row for row in sorted(batch_rows, key=lambda row: row[:3])}.values(),
    )


def test_streaming_holdings_match_replay_of_sample_log(spark, rough_dir, tmp_path):
    job_dir = run_stream_in_two_batches(
        spark, rough_dir, tmp_path, "ledger_calls", ledger.start_holdings
    )
    expected = replay(
        read_table_rows(rough_dir, "ledger_calls"), stop_at_gaps=True
    ).holdings
    assert_rows(ledger.read_holdings(spark, job_dir), expected)


def test_streaming_scores_from_saved_grade_model_match_fitted_model(
    spark, rough_dir, tmp_path
):
    model = regression.fit_grade_model(read_table(spark, rough_dir, "students"))
    assert_rows(
        regression.grade_model_publish(spark, rough_dir, output=str(tmp_path)),
        model.terms,
    )

    def start(stream, job_dir):
        return grades.start_grade_scoring(stream, f"{tmp_path}/grade_model", job_dir)

    harness = StreamingJobHarness(spark, tmp_path, "landed_files", start)
    files = read_table_rows(rough_dir, "landed_files")
    harness.deliver(files[::2])
    # The extra file is synthetic and is missing most feature columns.
    harness.deliver(
        [
            *files[1::2],
            *files[:20],
            {"file_id": -1, "feed": "grades", "body": "age\n17\n"},
        ]
    )
    harness.repeat_last_batch()
    scored_df = ingest.grade_csv_load(spark, rough_dir).select(
        "file_id", "line_no", model.prediction().alias("estimate")
    )
    expected = collect_sorted_rows(
        scored_df.withColumn("grade", round_half_down("estimate").cast("int"))
    )
    assert_rows(grades.read_grades(spark, harness.folder), expected)
    assert expected and (-1, 1) in collect_sorted_rows(
        grades.read_rejected_lines(spark, harness.folder), "file_id", "line_no"
    )
