"""Ingestion jobs that load landed files and raw images into typed tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import append
from tallyhouse.plans.defaults import output_folder
from tallyhouse.runtime import run_concurrently, repartition_small_scan
from tallyhouse.sinks.folders import replace_table
from tallyhouse.sources import delimited, envelopes, images
from tallyhouse.sources.landed import (
    accepted,
    read_feed,
    filter_rejected,
    write_validated_rows,
)
from tallyhouse.sources.tables import read_table

LINE_PARSERS = {
    "census": delimited.parse_census,
    "grades": delimited.parse_grades,
    "matrix": delimited.parse_numeric_matrix,
}


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    parse: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    return write_validated_rows(
        parse(read_feed(spark, data_dir, feed)), output_folder(spark, output, feed)
    )


def result_envelope_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load JSON goal exports into a typed table, quarantining files without a valid result."""
    return _load_feed(spark, data_dir, "goal_export", envelopes.parse_envelopes, output)


def result_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each goal export as valid, a failed query or a corrupt download."""
    return envelopes.audit_envelopes(read_feed(spark, data_dir, "goal_export"))


def census_files_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load headerless census files into one typed table with a 0/1 income label."""
    return _load_feed(spark, data_dir, "census", delimited.parse_census, output)


def grade_csv_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load student CSV files, with or without grades, into one typed table, mapping columns by header."""
    return _load_feed(spark, data_dir, "grades", delimited.parse_grades, output)


def numeric_matrix_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all-numeric CSV files as 30 features and a label, treating unparseable values as missing."""
    return _load_feed(spark, data_dir, "matrix", delimited.parse_numeric_matrix, output)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV feed line that fails validation, with its file, line number and rejection reason."""
    return append(
        filter_rejected(parse(read_feed(spark, data_dir, feed))).select(
            F.lit(feed).alias("feed"), "file_id", "line_no", "problem", "raw_text"
        )
        for feed, parse in LINE_PARSERS.items()
    )


def image_tensor_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load valid images as scaled pixels and one-hot labels, split for training, and quarantine invalid images."""
    validated_df = images.check_images(read_table(spark, data_dir, "garment_images"))
    quarantine = partial(
        replace_table,
        filter_rejected(validated_df),
        output_folder(spark, output, "invalid_images"),
    )
    split_df, _ = run_concurrently(
        spark, [partial(images.split_images, accepted(validated_df)), quarantine]
    )
    return images.image_tensors(repartition_small_scan(split_df)).select(
        "image_id", "split", "scaled", "label_one_hot"
    )
