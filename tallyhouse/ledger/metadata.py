"""Share token metadata, parsed from the JSON files referenced by company charters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.functions.text import parse_json_object
from tallyhouse.ledger.calls import MINTS, charters, is_call
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.sources.landed import get_latest_files

METADATA_SCHEMA = "name string, description string, external_url string, image string"


def token_uri(template: ColumnLike, token_no: ColumnLike) -> Column:
    """Replace ``{id}`` in the URI template with the token number as 64 hex digits, per ERC-1155."""
    return F.replace(template, F.lit("{id}"), F.lpad(F.lower(F.hex(token_no)), 64, "0"))


def token_metadata(log: DataFrame, token_files: DataFrame) -> DataFrame:
    """Return every token a deployed company tried to mint, with metadata from the latest file at its URI."""
    tokens = (
        log.filter(is_call(*MINTS) & (F.col("token_no") >= 0))
        .select("company_id", "token_no")
        .distinct()
    )
    with_uri = skew_safe_lookup(
        tokens, charters(log), ["company_id"], "inner"
    ).withColumn("uri", token_uri("uri", "token_no"))
    latest_files = get_latest_files(token_files, "path").select(
        F.col("path").alias("uri"),
        "file_id",
        parse_json_object("body", METADATA_SCHEMA).alias("metadata"),
    )
    with_metadata = skew_safe_lookup(with_uri, latest_files, ["uri"])
    return with_metadata.select(
        "company_id", "token_no", "company_name", "uri", "file_id", "metadata.*"
    )
