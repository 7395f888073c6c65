"""Reports on timeline posts. Each post is fetched many times, and reports use only its latest fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_period, month_name, week_of_month, year_month
from tallyhouse.functions.labels import case_when, collapse_other_labels
from tallyhouse.functions.text import fill_template, parse_integer
from tallyhouse.operators.aggregates import bucket_counts, value_counts
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.operators.rows import keep_first
from tallyhouse.periods import MONTH_NAMES, Period

# Default templates for an organisation's official account and post URLs; {org} is substituted per row.
OFFICIAL_AUTHOR = "comms@{org}.example.com"
LINK_PREFIX = "https://{org}.example.com/timeline/"

# Labels counted separately in summary sheets, the catch-all label, and the month column's header template.
NAMED_LABELS = ("Product", "Culture")
OTHER_LABEL = "Others"
SUMMARY_COLUMN = "Actual No Post in {month}"

# Display headers for post columns in CSV tabs.
POST_HEADERS = {
    "date_created": "Date Post Created",
    "time_created": "Time Post Created",
    "views": "Total Post Views",
    "comments": "Total Post Comments",
    "likes": "Total Post Like",
}


def get_latest_fetches(posts: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the latest fetch."""
    return keep_first(posts, ["post_id"], [F.desc("fetched_at")])


def is_reportable(author: str = OFFICIAL_AUTHOR) -> Column:
    """Return a predicate matching posts by the organisation's official account that have a creation date."""
    return (F.col("email") == fill_template(author)) & F.col("date_created").isNotNull()


def official_posts(
    posts: DataFrame, author: str = OFFICIAL_AUTHOR, period: Period | None = None
) -> DataFrame:
    """Return posts whose latest fetch is reportable, optionally within a period, and add a ``period`` column.

    A later fetch may change a post's author or date, so filtering before deduplicating could keep stale rows.
    Matching fetches are therefore checked against each post's latest fetch time. Only the ids and timestamps
    of the full history are shuffled, not its text.
    """
    candidates = posts.filter(is_reportable(author))
    if period:
        candidates = candidates.filter(in_period("date_created", period))
    last_fetch_times = posts.groupBy("post_id").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    latest = (
        get_latest_fetches(candidates)
        .join(last_fetch_times, "post_id")
        .filter("fetched_at >= last_fetched_at")
    )
    return latest.drop("last_fetched_at").withColumn(
        "period", year_month("date_created")
    )


def number_posts(posts: DataFrame) -> DataFrame:
    """Add ``week_of_month`` and a one-based ``row_no``, ordered by post id within each organisation and month."""
    numbered = number_rows(posts, ascending("post_id"), by=["org", "period"], start=1)
    return numbered.withColumn("week_of_month", week_of_month("date_created"))


def post_report(posts: DataFrame, link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Build the monthly listing from official posts. ``brand`` is left blank for editors to fill in."""
    return number_posts(posts).select(
        *"org row_no post_id".split(),
        fill_template(link_prefix + "{post_id}").alias("post_url"),
        F.lit("").alias("brand"),
        *"group_name label creator".split(),
        F.col("email").alias("creator_email"),
        *"week_of_month date_created".split(),
        month_name("date_created").alias("month_name"),
        *"time_created post_type content hashtags post_state views comments likes fetched_at period".split(),
    )


def label_ranking(posts: DataFrame) -> DataFrame:
    """Rank each organisation's labels by post count across all authors."""
    counts = value_counts(get_latest_fetches(posts), "label", by=["org"])
    return counts.selectExpr(
        "org", "label", "count AS post_count", "int(rank) AS label_rank"
    )


def weekly_engagement(posts: DataFrame) -> DataFrame:
    """Aggregate official posts into post, view, comment and like totals per organisation, month and week of month."""
    totals = [
        F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
        for metric in ("views", "comments", "likes")
    ]
    by_week = posts.groupBy(
        "org", "period", week_of_month("date_created").alias("week_of_month")
    )
    return by_week.agg(F.count("*").alias("post_count"), *totals)


def label_summary(
    posts: DataFrame,
    labels: Sequence[str] = NAMED_LABELS,
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """Count the given official posts per organisation, month and ``label_group``. Empty groups are omitted."""
    groups = posts.groupBy(
        "org",
        "period",
        collapse_other_labels("label", labels, other_label).alias("label_group"),
    )
    return groups.agg(F.count("*").alias("post_count"))


def label_month_matrix(
    posts: DataFrame,
    labels: Sequence[str] = NAMED_LABELS,
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """Pivot official post counts by month, with a row per organisation, year and label group, including empty groups."""
    counts = posts.groupBy(
        "org",
        F.year("date_created").alias("post_year"),
        F.month("date_created").alias("month"),
        collapse_other_labels("label", labels, other_label).alias("own_group"),
    ).count()
    month_totals = [
        F.expr(
            f"sum(if(month = {number} AND own_group = label_group, count, 0)) AS {name.lower()}"
        )
        for number, name in enumerate(MONTH_NAMES, start=1)
    ]
    exploded = counts.withColumn(
        "label_group", F.explode(F.lit([*labels, other_label]))
    )
    return exploded.groupBy("org", "post_year", "label_group").agg(*month_totals)


def merge_month_counts(
    sheets: DataFrame,
    month_posts: DataFrame,
    month: Period,
    labels: Sequence[str] = NAMED_LABELS,
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """Replace or append the month's column in the summary sheets, leaving all other cells unchanged.

    Rows for ``labels`` and ``other_label`` get their post counts; any other row gets 0.
    """
    header = SUMMARY_COLUMN.format(month=month.month_name)
    counts = bucket_counts(month_posts, "label", labels, other_label, by=["org"])
    with_counts = sheets.join(
        counts.select("org", F.struct("*").alias("counts")), "org", "left"
    )
    count = case_when(
        [
            (F.col("label") == label, F.col("counts")[label])
            for label in (*labels, other_label)
        ]
    )
    new_cell = F.coalesce(count, F.lit(0)).cast("string")
    headers = F.when(F.array_contains("headers", header), F.col("headers"))
    headers = headers.otherwise(F.array_append("headers", header))
    cells = F.zip_with(
        headers,
        "cells",
        lambda name, old_cell: F.when(name == header, new_cell).otherwise(old_cell),
    )
    return with_counts.withColumns({"headers": headers, "cells": cells}).select(
        *sheets.columns
    )


def sheet_cells(sheets: DataFrame) -> DataFrame:
    """Explode summary sheets into one row per non-label cell. Non-integer cells get a null value."""
    cells = sheets.select("*", F.posexplode("cells").alias("position", "cell"))
    return cells.select(
        "org",
        "line_no",
        (F.col("position") + 1).alias("column_no"),
        "label",
        F.get("headers", "position").alias("column_name"),
        parse_integer("cell").alias("cell_value"),
    )
