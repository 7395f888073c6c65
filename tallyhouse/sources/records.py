"""A splittable reader for CSV files of any size, with headers and multiline quoted fields.

Spark's built-in reader either treats every line break as a record boundary or reads each file in a single task. This
reader loads a file as lines, using as many input splits as its size requires. Each task tracks the quote state and
counts record starts within its split for both possible initial states: inside and outside a quoted field. Per-split
totals then determine the actual initial state. Only lines that belong to multiline records are shuffled.

A line, and therefore a whole split, either preserves the quote state, *toggles* it, or *resets* it to a value that is
independent of the initial state. The state at any point follows from the last reset and the parity of the toggles
since. A quote only opens a field at the start of that field, so a stray quote, such as an inch mark, affects only
its own record.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import array_literal, quoted
from tallyhouse.functions.labels import case_when
from tallyhouse.functions.text import (
    delimiter_pattern,
    is_csv_record,
    parse_number,
    split_csv,
)
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import as_schema, materialise
from tallyhouse.sources.landed import validation_columns

# Larger records are assumed to have an unclosed quote and fail before their lines are collected into one task.
MAX_RECORD_BYTES = 256 << 20

_SPLIT_KEYS = ["file", "split"]

# Counts are cumulative from the start of the split through the current line, for both initial quote states.
_COUNTED_LINES_SCHEMA = """
    file string, split bigint, text string, bytes int, lines bigint, starts_if_outside bigint, starts_if_inside bigint,
    open_if_outside boolean, open_if_inside boolean, part_if_outside boolean, part_if_inside boolean
"""

_QUOTED_TEXT = '(?:[^"]|"")*'

# Candidate types for schema inference, narrowest first, with the pattern that values must match.
_TYPE_INFERENCE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?",
}


def _unclosed_quote_patterns(delimiter: str) -> tuple[str, str]:
    """Return two regexes for lines ending inside a quoted field: for lines starting outside and inside quotes."""
    sep = delimiter_pattern(delimiter)
    unquoted = f'(?:[^"{sep}][^{sep}]*)?'
    unclosed = f'(?:(?:"{_QUOTED_TEXT}")?{unquoted}{sep})*"{_QUOTED_TEXT}'
    return f"^{unclosed}$", f'^{_QUOTED_TEXT}(?:"{unquoted}{sep}{unclosed})?$'


def _ends_inside_quotes(
    lines: pa.Array, initial_states: np.ndarray, delimiter: str = ","
) -> np.ndarray:
    """Flag which consecutive lines end inside quotes, one row per state in the ``initial_states`` column vector."""
    raw = lines.cast(pa.large_binary())
    patterns = _unclosed_quote_patterns(delimiter)
    if_outside, if_inside = (
        pc.match_substring_regex(raw, regex).to_numpy(zero_copy_only=False)
        for regex in patterns
    )
    toggle_parity = np.cumsum(if_outside & ~if_inside) % 2 == 1
    last_reset_idx = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_idx < 0,
            initial_states,
            (if_outside ^ toggle_parity)[last_reset_idx],
        )
        ^ toggle_parity
    )


def _count_within_splits(
    batches: Iterator[pa.RecordBatch], delimiter: str
) -> Iterator[pa.RecordBatch]:
    current_split = prev_counts = in_quotes = None
    for batch in batches:
        changed = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in _SPLIT_KEYS
        ]
        boundaries = [0, *(np.flatnonzero(np.logical_or(*changed)) + 1), len(batch)]
        for lines in (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        ):
            if current_split != (split := [lines[key][0] for key in _SPLIT_KEYS]):
                current_split = split
                prev_counts = np.zeros((3, 1), np.int64)
                in_quotes = np.array([[False], [True]])
            ends_in_quotes = _ends_inside_quotes(lines["text"], in_quotes, delimiter)
            starts_in_quotes = np.hstack([in_quotes, ends_in_quotes[:, :-1]])
            is_nonempty = ~pc.is_in(lines["text"], pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            counts = prev_counts + np.cumsum(
                [np.ones_like(is_nonempty), *(is_nonempty & ~starts_in_quotes)], axis=1
            )
            prev_counts = counts[:, -1:]
            in_quotes = ends_in_quotes[:, -1:]
            byte_lengths = pc.binary_length(lines["text"]).cast(pa.int32())
            columns = [
                *lines.columns,
                byte_lengths,
                *counts,
                *ends_in_quotes,
                *(starts_in_quotes | ends_in_quotes),
            ]
            yield pa.record_batch(
                columns,
                [field.split()[0] for field in _COUNTED_LINES_SCHEMA.split(",")],
            )


def _split_openings(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``opens_inside``) and its line and record offsets within the file."""
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(count_expr: str) -> Column:
        return F.coalesce(F.sum(F.expr(count_expr)).over(preceding_splits), F.lit(0))

    counts = [
        F.max(name).alias(name)
        for name in ("lines", "starts_if_outside", "starts_if_inside")
    ]
    end_states = [
        F.max_by(name, "lines").alias(name)
        for name in ("open_if_outside", "open_if_inside")
    ]
    totals = lines.groupBy(_SPLIT_KEYS).agg(*counts, *end_states)
    totals = totals.withColumn(
        "is_flipped",
        sum_preceding("int(open_if_outside AND NOT open_if_inside)") % 2 == 1,
    )
    reset_state = F.expr(
        "if(open_if_outside = open_if_inside, open_if_outside != is_flipped, null)"
    )
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_splits), F.lit(False)
    )
    return totals.withColumn(
        "opens_inside", last_reset_state != F.col("is_flipped")
    ).select(
        *_SPLIT_KEYS,
        "opens_inside",
        sum_preceding("lines").alias("lines_before"),
        sum_preceding("if(opens_inside, starts_if_inside, starts_if_outside)").alias(
            "records_before"
        ),
    )


def read_records(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    delimiter: str = ",",
) -> DataFrame:
    """Read the raw ``text`` of every record in the UTF-8 files at or under ``path``, without the trailing LF or CRLF.

    Each row includes the source ``file``, its ``record_no`` within that file (0 for the header) and its 1-based
    starting ``line_no``. Only LF terminates a line. Blank lines between records are skipped but count as lines.
    """
    delimiter_pattern(delimiter)

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_within_splits(batches, delimiter)

    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )
    # Materialise the lines to pin the split boundaries, which could differ on a rescan if the cluster changes.
    lines = materialise(
        lines.mapInArrow(add_running_counts, _COUNTED_LINES_SCHEMA), "csv-lines"
    )
    indexed = skew_safe_lookup(
        lines, materialise(_split_openings(lines), "csv-splits"), _SPLIT_KEYS, "inner"
    ).selectExpr(
        "file",
        "records_before + if(opens_inside, starts_if_inside, starts_if_outside) - 1 AS record_no",
        "lines_before + lines AS line_no",
        "text",
        "bytes",
        "if(opens_inside, part_if_inside, part_if_outside) AS is_part",
    )
    multiline = indexed.filter("is_part").groupBy("file", "record_no")
    first_line = F.min("line_no").alias("line_no")
    if (
        oversized := multiline.agg(first_line, F.sum("bytes").alias("bytes"))
        .filter(f"bytes > {max_record_bytes}")
        .first()
    ):
        raise ValueError(
            f"The quote on line {oversized.line_no} of {oversized.file} is open for {oversized.bytes:,} bytes."
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    merged = multiline.agg(first_line, F.array_join(sorted_lines, "\n").alias("text"))
    records = merged.union(
        indexed.filter(~F.col("is_part") & ~F.col("text").isin("", "\r")).select(
            *merged.columns
        )
    )
    return records.withColumn(
        "text", F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )


def _cells(
    records: DataFrame,
    headers: DataFrame,
    names: list[str],
    optional: Collection[str],
    delimiter: str,
) -> DataFrame:
    """Add ``cells`` for ``names`` and ``problem`` to records. Files missing a required column yield only the header."""
    requested, required = (
        array_literal(cols, "string")
        for cols in (names, [n for n in names if n not in optional])
    )
    header = F.col("header")
    file_layouts = headers.withColumn(
        "header", split_csv(F.lower("text"), delimiter)
    ).select(
        "file",
        F.size(header).alias("width"),
        F.transform(
            requested,
            lambda name: F.array_position(header, F.lower(name)).cast("int") - 1,
        ).alias("places"),
        F.filter(required, lambda name: ~F.array_contains(header, F.lower(name))).alias(
            "lacking"
        ),
    )
    error = case_when(
        [
            (
                F.size("lacking") > 0,
                F.concat(F.lit("header lacks "), F.array_join("lacking", ", ")),
            ),
            (~is_csv_record("text", delimiter), "stray quote"),
            (F.size("fields") != F.col("width"), "wrong number of fields"),
        ]
    )
    return (
        skew_safe_lookup(records, file_layouts, ["file"], "inner")
        .filter("(record_no = 0) = (size(lacking) > 0)")
        .withColumn("fields", split_csv("text", delimiter))
        .withColumns(
            {
                "cells": F.expr("transform(places, at -> nullif(get(fields, at), ''))"),
                "problem": error,
            }
        )
    )


def _cast_cells(cells: Column, schema: StructType) -> list[Column]:
    def cast_value(text: Column, dtype: str) -> Column:
        return parse_number(text) if dtype == "double" else text.try_cast(dtype)

    return [
        cast_value(cells[i], field.dataType.simpleString()).alias(field.name)
        for i, field in enumerate(schema)
    ]


def _headers(records: DataFrame) -> DataFrame:
    return materialise(
        records.filter("record_no = 0").select("file", "text"), "csv-headers"
    )


def validate_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    optional: Collection[str] = (),
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV files into validated rows with ``file``, a 1-based ``record_no``, ``line_no`` and the typed columns.

    Columns are matched case-insensitively against each file's header; extra columns are dropped. Empty or uncastable
    values become null, and strings are otherwise preserved exactly. Records with the wrong field count or a stray
    quote are rejected. If a required column is missing, the entire file is rejected with one error on its header.
    """
    schema = as_schema(schema)
    records = read_records(spark, path, delimiter=delimiter)
    df = _cells(records, _headers(records), schema.names, optional, delimiter)
    return df.select(
        "file",
        "record_no",
        "line_no",
        *_cast_cells(df.cells, schema),
        *validation_columns(df.problem, "text"),
    )


def _infer_schema(rows: DataFrame, names: list[str]) -> StructType:
    cell = F.col("col")
    matches = {
        dtype: cell.rlike(rf"\A *({pattern}) *\z")
        for dtype, pattern in _TYPE_INFERENCE_PATTERNS.items()
    }
    narrowest_type = case_when(
        [
            (F.every(match & cell.try_cast(t).isNotNull()), t)
            for t, match in matches.items()
        ]
    )
    inferred_types = dict(
        rows.select(F.posexplode("cells"))
        .dropna()
        .groupBy("pos")
        .agg(narrowest_type)
        .collect()
    )
    return as_schema(
        ", ".join(
            f"{quoted(name)} {inferred_types.get(i) or 'string'}"
            for i, name in enumerate(names)
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV files like ``validate_csv``, but return only the typed columns and fail the job on an invalid record.

    If no schema is given, column names come from the first file, each with the narrowest type that fits all its values.
    """
    records = read_records(spark, path, delimiter=delimiter)
    headers = _headers(records)
    if schema:
        names = as_schema(schema).names
    elif (
        first_header := headers.orderBy("file")
        .select(split_csv("text", delimiter))
        .first()
    ):
        names = first_header[0]
    else:
        raise ValueError(f"There is no header in {path} to infer columns from.")
    parse_error = F.raise_error(
        F.format_string("%s on line %d of %s", "problem", "line_no", "file")
    )
    cells = (
        F.when(F.col("problem").isNull(), F.col("cells"))
        .otherwise(parse_error)
        .alias("cells")
    )
    df = _cells(records, headers, names, (), delimiter).select(cells)
    return df.select(
        *_cast_cells(df.cells, as_schema(schema or _infer_schema(df, names)))
    )
