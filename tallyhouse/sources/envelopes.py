"""Parsers for JSON query results. A valid file contains its records in the ``query_result.data.rows`` array.

Each body is parsed once into a VARIANT, which preserves the JSON type of every value. An invalid record or value
therefore cannot corrupt the rest of the file, and a string containing serialised JSON is not mistaken for a record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import as_column, quoted
from tallyhouse.functions.dates import parse_time
from tallyhouse.functions.labels import case_when
from tallyhouse.functions.text import parse_integer, parse_json_document, parse_number
from tallyhouse.sources.landed import validation_columns

# JSON allows duplicate keys, with the last value taking precedence. Spark rejects such documents unless this is set.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Status code that the query service returns for a failed job.
FAILED_JOB_STATUS = 4


class Field(NamedTuple):
    """Maps a JSON record key to an output column and the function that parses its value."""

    key: str
    column: str
    parse: Callable[[Column], Column] = as_column
    required: bool = False


# Fields of a goal export. A record missing a required field is counted as incomplete.
GOAL_EXPORT_FIELDS = (
    Field("Goal ID", "goal_id", parse_integer, required=True),
    Field("Owner ID", "owner_id", parse_integer, required=True),
    Field("Goal Name", "goal_name"),
    Field("Target", "target", parse_number),
    Field("Current Value", "current_value", parse_number),
    Field("Due Date", "due_date", parse_time, required=True),
    Field("Last Updated At", "last_updated_at", parse_time),
)


def _parse_envelope_json(files: DataFrame) -> DataFrame:
    files.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    records = F.col("records")
    status = F.try_variant_get("envelope", "$.job.status", "string")
    outcome = case_when(
        [
            (records.isNotNull(), "ok"),
            (F.col("body").isNull() | ~F.col("body").rlike(r"(?U)\S"), "blank"),
            (F.col("envelope").isNull(), "malformed"),
            (status.try_cast("double") == FAILED_JOB_STATUS, "query_failed"),
        ],
        default="no_result",
    )
    unusable_body = F.when(records.isNull(), F.col("body")).alias("unusable_body")
    return (
        files.withColumn("envelope", parse_json_document("body"))
        .withColumn(
            "records",
            F.try_variant_get("envelope", "$.query_result.data.rows", "array<variant>"),
        )
        .select("file_id", "org", outcome.alias("outcome"), records, unusable_body)
    )


def _text_values(record: Column, fields: Sequence[Field]) -> Column:
    fields_ddl = ", ".join(f"{quoted(field.key)}: string" for field in fields)
    return F.try_variant_get(record, "$", f"struct<{fields_ddl}>")


def parse_envelopes(
    files: DataFrame, fields: Sequence[Field] = GOAL_EXPORT_FIELDS
) -> DataFrame:
    """Return one validated row per record, with a 0-based ``row_no``, and one rejected row per file with no result.

    Missing or unparseable values become null without affecting the rest of the record.
    """
    records = _parse_envelope_json(files).select(
        "*", F.posexplode_outer("records").alias("row_no", "record")
    )
    records = records.filter("row_no IS NOT NULL OR outcome != 'ok'")
    return records.withColumn("values", _text_values(F.col("record"), fields)).select(
        "file_id",
        "row_no",
        "org",
        *[
            field.parse(F.col("values")[field.key]).alias(field.column)
            for field in fields
        ],
        *validation_columns(F.nullif("outcome", F.lit("ok")), "unusable_body"),
    )


def audit_envelopes(
    files: DataFrame, fields: Sequence[Field] = GOAL_EXPORT_FIELDS
) -> DataFrame:
    """Return one row per file with its parse outcome and, if ``ok``, its total and incomplete record counts.

    The other outcomes are ``blank``, ``malformed``, ``query_failed`` and ``no_result``.
    """
    required_fields = [field for field in fields if field.required]

    def is_incomplete(values: Column) -> Column:
        return reduce(
            or_, [values[field.key].isNull() for field in required_fields], F.lit(False)
        )

    values = F.transform(
        "records", lambda record: _text_values(record, required_fields or fields)
    )
    return _parse_envelope_json(files).select(
        "file_id",
        "org",
        "outcome",
        F.array_size("records").cast("long").alias("row_count"),
        F.array_size(F.filter(values, is_incomplete))
        .cast("long")
        .alias("incomplete_rows"),
    )
