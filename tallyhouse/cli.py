"""The command line: scheduled refreshes, streaming jobs and the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.rows import MissingColumnsError
from tallyhouse.plans import (
    classification,
    evaluation,
    images,
    ingest,
    ledger,
    posts,
    regression,
    workbooks,
    workforce,
)
from tallyhouse.reports import workbooks as publishing
from tallyhouse.reports.posts import LINK_PREFIX, OFFICIAL_AUTHOR, POST_HEADERS
from tallyhouse.runtime import build_session
from tallyhouse.sinks.folders import folder_name
from tallyhouse.sinks.formats import PARQUET, Csv
from tallyhouse.sinks.workbook import Workbook
from tallyhouse.sources.landed import write_validated_rows
from tallyhouse.sources.records import validate_csv
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.batches import read_parquet_stream
from tallyhouse.streaming.goals import start_goal_upserts, start_update_record
from tallyhouse.streaming.grades import start_grade_scoring
from tallyhouse.streaming.ledger import start_holdings
from tallyhouse.streaming.posts import start_label_counts, start_post_listings

PLAN_MODULES = (
    workbooks,
    workforce,
    posts,
    ingest,
    regression,
    evaluation,
    classification,
    images,
    ledger,
)

# Streaming job name -> (input table, function that starts the query).
STREAMS = {
    "post-listings": ("posts", start_post_listings),
    "label-counts": ("posts", start_label_counts),
    "update-record": ("goals", start_update_record),
    "goal-upserts": ("landed_files", start_goal_upserts),
    "holdings": ("ledger_calls", start_holdings),
    "grades": ("landed_files", start_grade_scoring),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``tallyhouse.plans`` functions that take ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is JSON, an ISO timestamp or a plain string."""
    name, _, value = text.partition("=")
    for parse in (json.loads, datetime.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _list(arguments: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.query]
    settings = dict(arguments.set)
    known = list(inspect.signature(query).parameters)[2:]
    if unknown := settings.keys() - set(known):
        raise SystemExit(
            f"{arguments.query} has no setting {', '.join(unknown)}; it has: {', '.join(known) or 'none'}"
        )
    result = query(build_session(arguments.query), arguments.data, **settings)
    if arguments.save:
        result.write.mode("errorifexists").parquet(arguments.save)
    else:
        result.show(truncate=40)


def _create_workbook(
    spark: SparkSession, arguments: argparse.Namespace, name: str, **headers: str
) -> Workbook:
    return Workbook(
        spark,
        f"{arguments.output}/{name}",
        Csv(headers) if arguments.format == "csv" else PARQUET,
    )


def _nightly(arguments: argparse.Namespace) -> None:
    spark = build_session("nightly-refresh")
    checkin, kpi = (
        _create_workbook(spark, arguments, name) for name in ("checkin", "kpi")
    )
    inputs = read_tables(
        spark, arguments.data, *publishing.nightly_inputs(arguments.review_period)
    )
    publishing.refresh_nightly(
        inputs, arguments.as_of, checkin, kpi, arguments.review_period
    )


def _posts(arguments: argparse.Namespace) -> None:
    spark = build_session("post-refresh")
    inputs = read_tables(spark, arguments.data, *publishing.POST_INPUTS)
    workbook = _create_workbook(spark, arguments, "posts", **POST_HEADERS)
    publish = (
        publishing.republish_post_workbook
        if arguments.all_months
        else publishing.refresh_post_workbook
    )
    publish(inputs, arguments.as_of, workbook, arguments.author, arguments.link_prefix)


def _load_csv(arguments: argparse.Namespace) -> None:
    records = validate_csv(
        build_session("load-csv"),
        arguments.files,
        arguments.schema,
        delimiter=arguments.delimiter,
    )
    write_validated_rows(records, arguments.output)


def _stream(arguments: argparse.Namespace) -> None:
    table, start_query = STREAMS[arguments.job]
    if start_query is start_update_record and not arguments.data:
        raise SystemExit(
            "update-record needs --data, the folder with the employees table"
        )
    if start_query is start_grade_scoring and not arguments.model:
        raise SystemExit(
            "grades needs --model, the folder that grade_model_publish wrote"
        )
    if arguments.buckets and start_query not in (start_goal_upserts, start_holdings):
        raise SystemExit("only goal-upserts and holdings have --buckets")
    spark = build_session(arguments.job)
    inputs = [
        read_parquet_stream(spark, arguments.inbox, table, arguments.files_per_batch)
    ]
    if start_query is start_update_record:
        inputs.append(read_table(spark, arguments.data, "employees"))
    if start_query is start_grade_scoring:
        inputs.append(arguments.model)
    bucket_kwargs = {"buckets": arguments.buckets} if arguments.buckets else {}
    start_query(
        *inputs, arguments.output, interval=arguments.interval, **bucket_kwargs
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list, "list the ready-made queries")

    run = add_command("run", _run, "run a ready-made query")
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    run.add_argument(
        "--save",
        help="new Parquet folder for the result; without it the first rows are shown",
    )

    nightly = add_command(
        "nightly", _nightly, "publish the check-in workbook and then the KPI workbook"
    )
    nightly.add_argument(
        "--review-period",
        type=folder_name,
        help="the review under way, such as 2022-Q2",
    )

    monthly = add_command(
        "posts",
        _posts,
        "publish the month's official posts and update the summary sheets",
    )
    monthly.add_argument("--author", default=OFFICIAL_AUTHOR)
    monthly.add_argument("--link-prefix", default=LINK_PREFIX)
    monthly.add_argument(
        "--all-months",
        action="store_true",
        help="rebuild all listings and their counts instead",
    )

    for refresh in (nightly, monthly):
        refresh.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        refresh.add_argument("--output", required=True, help="folder for the workbooks")
        refresh.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        refresh.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )

    load = add_command(
        "load-csv",
        _load_csv,
        "load headed CSV files of any size, setting unreadable records aside",
    )
    load.add_argument("--files", required=True, help="a file, or a folder of them")
    load.add_argument(
        "--schema",
        required=True,
        help="the columns to load, such as 'id bigint, note string'",
    )
    load.add_argument(
        "--delimiter",
        default=",",
        help="the character between cells, such as ';' or a tab",
    )
    load.add_argument("--output", required=True, help="folder for the typed table")

    stream = add_command(
        "stream", _stream, "keep a report current from arriving Parquet files"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--data", help="folder with the employees table, for update-record"
    )
    stream.add_argument("--model", help="folder of the stored model, for grades")
    stream.add_argument("--files-per-batch", type=int, default=1_000)
    stream.add_argument(
        "--buckets",
        type=int,
        help="partitions of a new table, for goal-upserts and holdings",
    )
    stream.add_argument(
        "--interval",
        help="keep running, with a batch this often; default: stop when caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (AnalysisException, FileExistsError, MissingColumnsError) as error:
        raise SystemExit(str(error)) from error
