"""Deduplicate runs of lines across the corpus with sliding windows, using only Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spans import merge_spans
from tallyhouse.llm.tables import with_merge_join_hint, unique_column_name
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, scratch_tables

# Characters trimmed from both ends of a line before comparison.
PADDING = " \t\r"


def _split_lines() -> Column:
    return F.split("text", "\n")


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash("text")


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return a row per ``window_size`` consecutive non-blank lines: a 128-bit hash and the range ``[start, stop)``."""
    numbered_lines = F.transform(
        _split_lines(),
        lambda line, index: F.struct(
            index.alias("number"), F.btrim(line, F.lit(PADDING)).alias("line")
        ),
    )
    non_blank = F.col("filled")

    def hash_window(start: Column) -> Column:
        lines = [non_blank[start + offset]["line"] for offset in range(window_size)]
        return F.struct(
            F.xxhash64(F.lit(0), *lines).alias("high"),
            F.xxhash64(F.lit(1), *lines).alias("low"),
            non_blank[start]["number"].alias("start"),
            (non_blank[start + window_size - 1]["number"] + 1).alias("stop"),
        )

    window_starts = F.when(
        F.size(non_blank) >= window_size,
        F.sequence(F.lit(0), F.size(non_blank) - window_size),
    )
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            _text_version().alias("version"),
            F.filter(numbered_lines, lambda x: x["line"] != "").alias("filled"),
        )
        .select("doc_id", "version", F.inline(F.transform(window_starts, hash_window)))
    )


def repeated_line_spans(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Return ``doc_id``, ``version`` and the merged ``spans`` of lines to remove for each text with duplicate windows.

    First occurrences are found by aggregation, so even a window present in every document shuffles only one row
    per task at that step, and Spark can split skewed partitions in the join back to the windows.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line.")
    with scratch_tables(documents.sparkSession) as retain:
        windows = materialise(
            _hash_line_windows(documents, window_size), "line-windows"
        )
        location = F.struct("doc_id", "version", "start")
        stats = windows.groupBy("high", "low").agg(
            F.min(location).alias("first"), F.count("*").alias("times")
        )
        duplicates = skew_safe_lookup(
            windows, stats.filter("times > 1"), ["high", "low"], "inner"
        ).filter(location != F.col("first"))
        return retain(
            materialise(
                merge_spans(duplicates, ["doc_id", "version"]), "repeated-lines"
            )
        )


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate windows of ``window_size`` lines from ``text``, keeping the first by ``doc_id`` and then line.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Windows skip
    blank lines, which are removed only if they lie inside a removed window. Duplicates are detected on the
    original input, so a window that overlaps its own first occurrence is also removed.

    Every row is returned, with ``n_lines``, ``n_removed`` and ``removed_spans`` (zero-based line ranges
    ``[start, stop)``). Existing columns with these names are replaced, and the rest pass through. A null text stays
    null and has no lines; a text that loses all its lines becomes empty. Rows with the same id and text count as
    one document and get the same result. Rows with a null id are excluded from deduplication and keep their text.
    """
    lines_col, version_col, repeats_col = (
        unique_column_name(documents, name) for name in ("lines", "version", "repeats")
    )
    duplicate_spans = repeated_line_spans(documents, window_size).toDF(
        "doc_id", version_col, repeats_col
    )
    spans = F.col("removed_spans")
    keep_starts = F.array_prepend(spans["stop"], 0)
    keep_stops = F.array_append(spans["start"], F.size(lines_col))
    kept_lines = F.flatten(
        F.zip_with(
            keep_starts,
            keep_stops,
            lambda start, stop: F.slice(lines_col, start + 1, stop - start),
        )
    )
    output_columns = {
        "text": F.array_join(kept_lines, "\n"),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
        "n_removed": F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
        ),
    }
    return (
        documents.withColumn(version_col, _text_version())
        .join(with_merge_join_hint(duplicate_spans), ["doc_id", version_col], "left")
        .withColumns(
            {
                lines_col: _split_lines(),
                "removed_spans": F.coalesce(repeats_col, F.array()),
            }
        )
        .withColumns(output_columns)
        .drop(lines_col, version_col, repeats_col)
    )
