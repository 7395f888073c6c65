"""Streaming jobs that maintain monthly post listings and label counts, handling late, duplicate and updated posts.

Spark's state store tracks each post's latest fetch, so a batch contains only changed posts. It rewrites their
current and previous month partitions, and renumbers only their organisations' listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.dates import year_month
from tallyhouse.operators.aggregates import bucket_counts
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.reports.posts import (
    NAMED_LABELS,
    OFFICIAL_AUTHOR,
    is_reportable,
    number_posts,
)
from tallyhouse.runtime import materialise
from tallyhouse.streaming.batches import start_stateful_batch_query
from tallyhouse.streaming.stores import (
    StreamTable,
    rewrite_partitions,
    get_affected_partitions,
)

MONTH_KEYS = ["org", "period"]
POST_KEYS = [*MONTH_KEYS, "post_id"]

LISTING_SCHEMA = """
    org string, period string, row_no bigint, post_id bigint, fetched_at timestamp_ntz, date_created date,
    week_of_month int, label string, post_state string, views bigint, comments bigint, likes bigint
"""
LABEL_SCHEMA = "post_id bigint, org string, period string, label string"
_LISTING_COLUMNS = (
    "fetched_at",
    "date_created",
    "label",
    "post_state",
    "views",
    "comments",
    "likes",
)


def _post_changes(fetches: DataFrame, columns: Sequence[str], author: str) -> DataFrame:
    """Emit the latest version of each post in a batch, once per organisation and month it was ever reportable in.

    ``is_current`` marks the row to upsert; the others are tombstones for a post whose date or author changed.
    """
    month_key = F.when(
        is_reportable(author),
        F.struct("org", year_month("date_created").alias("period")),
    )
    latest_df = (
        fetches.withColumn("month", month_key)
        .groupBy("post_id")
        .agg(
            F.max_by(
                F.when(F.col("month").isNotNull(), F.struct("month", *columns)),
                "fetched_at",
            ).alias("post"),
            F.collect_set("month").alias("months"),
        )
    )
    exploded_df = latest_df.select(
        "post_id", "post.*", F.explode("months").alias("place")
    )
    return exploded_df.select(
        "place.*",
        "post_id",
        *columns,
        F.col("month").eqNullSafe(F.col("place")).alias("is_current"),
    )


def _apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the current versions of changed posts and delete rows that match a tombstone."""
    return existing_df.join(changes_df, POST_KEYS, "left_anti").unionByName(
        changes_df.filter("is_current").select(*existing_df.columns)
    )


def _listings_table(spark: SparkSession, folder: str) -> StreamTable:
    return StreamTable(spark, f"{folder}/listings", LISTING_SCHEMA)


def start_post_listings(
    fetches: DataFrame,
    folder: str,
    author: str = OFFICIAL_AUTHOR,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain numbered monthly listings of official posts, renumbering a month when a late post arrives."""
    listings_table = _listings_table(fetches.sparkSession, folder)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        def update_listings(existing_df: DataFrame) -> list[DataFrame]:
            changed_months_df = changes_df.select(*MONTH_KEYS).distinct()
            affected_df = skew_safe_lookup(
                existing_df, changed_months_df, MONTH_KEYS, "left_semi"
            ).select(*POST_KEYS, *_LISTING_COLUMNS)
            renumbered_df = number_posts(
                materialise(_apply_changes(affected_df, changes_df), "posts")
            )
            return [
                skew_safe_lookup(
                    existing_df, changed_months_df, MONTH_KEYS, "left_anti"
                ).unionByName(renumbered_df)
            ]

        rewrite_partitions(
            [listings_table],
            get_affected_partitions(changes_df),
            batch_id,
            update_listings,
        )

    return start_stateful_batch_query(
        _post_changes(fetches, _LISTING_COLUMNS, author),
        process_batch,
        folder,
        interval,
    )


def read_post_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listings written to ``folder`` by ``start_post_listings``."""
    return _listings_table(spark, folder).read()


def _count_columns(named: Sequence[str]) -> list[str]:
    return [f"{label.lower()}_posts" for label in (*named, "other")]


def _label_counts_table(
    spark: SparkSession, folder: str, named: Sequence[str]
) -> StreamTable:
    counts_ddl = ", ".join(f"{quoted(name)} bigint" for name in _count_columns(named))
    return StreamTable(
        spark, f"{folder}/counts", f"org string, period string, {counts_ddl}"
    )


def start_label_counts(
    fetches: DataFrame,
    folder: str,
    author: str = OFFICIAL_AUTHOR,
    named: Sequence[str] = NAMED_LABELS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each organisation's monthly post counts by label, using each post's latest label."""
    spark = fetches.sparkSession
    tables = [
        StreamTable(spark, f"{folder}/labels", LABEL_SCHEMA),
        _label_counts_table(spark, folder, named),
    ]

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        def update_label_counts(labels_df: DataFrame, _: DataFrame) -> list[DataFrame]:
            labels_df = _apply_changes(labels_df, changes_df)
            return [
                labels_df,
                bucket_counts(labels_df, "label", named, "_other", MONTH_KEYS).toDF(
                    *MONTH_KEYS, *_count_columns(named)
                ),
            ]

        rewrite_partitions(
            tables, get_affected_partitions(changes_df), batch_id, update_label_counts
        )

    return start_stateful_batch_query(
        _post_changes(fetches, ["label"], author), process_batch, folder, interval
    )


def read_label_counts(
    spark: SparkSession, folder: str, named: Sequence[str] = NAMED_LABELS
) -> DataFrame:
    """Read the counts written to ``folder`` by ``start_label_counts``."""
    return _label_counts_table(spark, folder, named).read()
