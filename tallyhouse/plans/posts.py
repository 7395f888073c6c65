"""Queries and publishing jobs for timeline posts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.periods import reporting_month
from tallyhouse.plans.defaults import AS_OF, output_folder
from tallyhouse.reports import posts, workbooks
from tallyhouse.sinks.formats import Csv
from tallyhouse.sinks.workbook import Workbook
from tallyhouse.sources.tables import read_table, read_tables

POST_EXPORT_SCHEMA = """
    post_id bigint, org string, group_name string, date_created date, content string, hashtags string,
    views bigint
"""


def post_label_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each organisation's post labels by frequency."""
    return posts.label_ranking(read_table(spark, data_dir, "posts"))


def post_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate official post counts, views, comments and likes by organisation and week of the month."""
    return posts.weekly_engagement(
        posts.official_posts(read_table(spark, data_dir, "posts"))
    )


def post_label_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary sheet from history: official post counts per label group, pivoted by month."""
    return posts.label_month_matrix(
        posts.official_posts(read_table(spark, data_dir, "posts"))
    )


def post_month_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the reporting month's official posts, update the summary sheets and return the listing."""
    workbook = Workbook(spark, output_folder(spark, output, "posts"))
    workbooks.refresh_post_workbook(
        read_tables(spark, data_dir, *workbooks.POST_INPUTS), as_of, workbook
    )
    published_df = workbooks.post_tab(workbook).read()
    return published_df.filter(
        F.col("period") == reporting_month(as_of).year_month
    ).drop("period", "fetched_at")


def post_summary_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Merge the month's post counts into the stored summary sheets and return all their cells."""
    fetches, landed_files = read_tables(
        spark, data_dir, *workbooks.POST_INPUTS
    ).values()
    workbook = Workbook(spark, output_folder(spark, output, "posts"))
    month_posts = posts.official_posts(fetches, period=reporting_month(as_of))
    workbooks.update_summary(month_posts, landed_files, as_of, workbook)
    return workbook.read("summary_cells")


def post_month_close(
    spark: SparkSession,
    data_dir: str,
    *,
    first_published: datetime = datetime(2022, 6, 6),
    as_of: date = date(2022, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Backfill all months from fetches before ``first_published``, then overwrite only the completed month."""
    fetches = read_table(spark, data_dir, "posts")
    workbook = Workbook(spark, output_folder(spark, output, "posts"))
    workbooks.publish_post_history(
        fetches.filter(F.col("fetched_at") < timestamp_literal(first_published)),
        workbook,
    )
    workbooks.publish_post_month(fetches, as_of, workbook)
    return (
        workbooks.post_tab(workbook)
        .read()
        .select("period", "post_id", "org", "fetched_at", "label", "views")
    )


def report_csv_publish(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish all posts, including free-text columns, as a CSV tab with display headers and read it back."""
    latest_posts = posts.get_latest_fetches(read_table(spark, data_dir, "posts"))
    workbook = Workbook(
        spark, output_folder(spark, output, "post_export"), Csv(posts.POST_HEADERS)
    )
    columns = (
        "post_id",
        "org",
        "group_name",
        "date_created",
        "content",
        "hashtags",
        "views",
    )
    workbook.write("all_posts", latest_posts.select(*columns))
    return workbook.read("all_posts", POST_EXPORT_SCHEMA)
