"""Streaming prediction of final grades from raw class files, using a previously saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.arithmetic import round_half_down
from tallyhouse.models.storage import load_model
from tallyhouse.runtime import as_schema
from tallyhouse.sinks.folders import replace_table
from tallyhouse.sources.delimited import parse_grades
from tallyhouse.sources.landed import accepted, filter_by_feed, filter_rejected
from tallyhouse.streaming.batches import start_batch_query
from tallyhouse.streaming.stores import StreamTable

SCORED_LINES_SCHEMA = "file_id bigint, line_no int, estimate double, grade int, problem string, raw_text string"


def _read_scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return (
        StreamTable(
            spark, f"{folder}/lines", f"{SCORED_LINES_SCHEMA}, batch string", "batch"
        )
        .read()
        .drop("batch")
    )


def start_grade_scoring(
    landed_files: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score every line of incoming ``grades`` files; lines with an unparseable number get a null estimate.

    Files missing a predictor column and lines with the wrong field count are recorded as rejected without failing
    the query. Each batch writes its own partition, and Spark's state store deduplicates files across batches.
    """
    model = load_model(landed_files.sparkSession, model_path)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        scored_df = parse_grades(files_df).withColumn(
            "estimate", F.when(F.col("problem").isNull(), model.prediction())
        )
        graded_df = scored_df.withColumn(
            "grade", round_half_down("estimate").try_cast("int")
        )
        replace_table(
            graded_df.to(as_schema(SCORED_LINES_SCHEMA)),
            f"{folder}/lines/batch={batch_id}",
        )

    return start_batch_query(
        filter_by_feed(landed_files, "grades").dropDuplicates(["file_id"]),
        process_batch,
        folder,
        interval,
    )


def read_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the estimates and integer grades written to ``folder`` by ``start_grade_scoring``."""
    return accepted(_read_scored_lines(spark, folder))


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines rejected by ``start_grade_scoring``, with reasons. A rejected file appears as its first line."""
    return filter_rejected(_read_scored_lines(spark, folder)).drop("estimate", "grade")
