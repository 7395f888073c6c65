"""Readers and shared parsing helpers for landed files, which are stored as one row per raw text file.

Parsers return *validated* rows: the typed columns plus ``problem`` (null for valid rows) and ``raw_text``
(the input that failed to parse). This produces both valid and rejected rows in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import split_lines
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.operators.rows import keep_first
from tallyhouse.runtime import repartition_small_scan
from tallyhouse.sinks.folders import overwrite_writer
from tallyhouse.sources.tables import read_table


def read_landed_files(
    spark: SparkSession, path: str, feed: str, org_pattern: str | None = None
) -> DataFrame:
    """Recursively read the text files under ``path`` as ``landed_files`` rows, numbered in arrival order.

    The first capture group of ``org_pattern`` extracts the organisation from each file path.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    org = (
        F.nullif(F.regexp_extract("path", org_pattern, 1), F.lit(""))
        if org_pattern
        else F.lit(None)
    )
    return number_rows(
        files, ascending("modificationTime", "path"), start=1, name="file_id"
    ).select(
        "file_id",
        F.lit(feed).alias("feed"),
        org.cast("string").alias("org"),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def filter_by_feed(files: DataFrame, feed: str) -> DataFrame:
    """Return the files that belong to ``feed``."""
    return files.filter(F.col("feed") == feed)


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed from the ``landed_files`` table in ``data_dir``, repartitioned for parallel parsing."""
    return repartition_small_scan(
        filter_by_feed(read_table(spark, data_dir, "landed_files"), feed)
    )


def get_latest_files(files: DataFrame, key_col: str) -> DataFrame:
    """Return the most recently landed file for each non-null value of ``key_col``."""
    return keep_first(
        files.filter(F.col(key_col).isNotNull()), [key_col], [F.desc("file_id")]
    )


def explode_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line with ``file_id``, the passthrough columns, a 1-based ``line_no`` and ``line``."""
    lines = files.select(
        "file_id",
        *passthrough_cols,
        F.posexplode(split_lines("body")).alias("line_no", "line"),
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def validation_columns(error: Column, raw_text_col: str) -> list[Column]:
    """Build the trailing ``problem`` and ``raw_text`` columns of validated rows."""
    return [
        error.alias("problem"),
        F.when(error.isNotNull(), F.col(raw_text_col)).alias("raw_text"),
    ]


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows without the validation columns."""
    return validated_df.filter("problem IS NULL").drop("problem", "raw_text")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter("problem IS NOT NULL")


def write_validated_rows(validated_df: DataFrame, path: str) -> DataFrame:
    """Write valid rows to ``<path>/status=accepted`` and invalid rows to ``status=rejected`` in a single pass.

    Returns the valid rows, read back from storage.
    """
    status_df = validated_df.withColumn(
        "status", F.expr("if(problem IS NULL, 'accepted', 'rejected')")
    )
    overwrite_writer(status_df, path).format("parquet").partitionBy("status").save()
    stored_df = validated_df.sparkSession.read.schema(status_df.schema).parquet(path)
    return stored_df.filter("status = 'accepted'").drop("status", "problem", "raw_text")
