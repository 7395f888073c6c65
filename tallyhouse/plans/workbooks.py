"""Daily workbook jobs. Each publishes all its tabs and reads back the main ones."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import append
from tallyhouse.plans.defaults import AS_OF, REVIEW_PERIOD, output_folder
from tallyhouse.reports import input_audit, workbooks
from tallyhouse.runtime import run_concurrently
from tallyhouse.sinks.formats import Csv
from tallyhouse.sinks.text_files import read_raw_csv
from tallyhouse.sinks.workbook import Workbook
from tallyhouse.sources.tables import read_tables

# Columns to read back from each exported tab.
_EMPLOYEE_MONTH_COLUMNS = ("org", "directorate", "employee_name", "progress_month")
_KPI_COLUMNS = (*_EMPLOYEE_MONTH_COLUMNS, "goal_type", "goal_name", "kpi_dependency")
_READ_BACK_COLUMNS = {
    "staff": _KPI_COLUMNS,
    "board": _KPI_COLUMNS,
    "update_record": _EMPLOYEE_MONTH_COLUMNS,
}


def checkin_workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    review_period: str | None = REVIEW_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Publish the check-in workbook and return its objective tab."""
    workbook = Workbook(spark, output_folder(spark, output, "checkin"))
    inputs = read_tables(spark, data_dir, *workbooks.checkin_inputs(review_period))
    workbooks.refresh_checkin_workbook(inputs, as_of, workbook, review_period)
    return workbook.read("objective")


def kpi_workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the KPI workbook and return its staff and board tabs."""
    workbook = Workbook(spark, output_folder(spark, output, "kpi"))
    workbooks.refresh_kpi_workbook(
        read_tables(spark, data_dir, *workbooks.KPI_INPUTS), as_of, workbook
    )
    combined_df = append(
        workbook.read(tab).withColumn("tab", F.lit(tab)) for tab in ("staff", "board")
    )
    return combined_df.select(
        "org",
        "row_no",
        "tab",
        "row_id",
        "employee_name",
        "directorate",
        "goal_name",
        "percentage",
        "kpi_status",
    )


def simple_kpi_workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the simplified KPI workbook and return its progress tab."""
    workbook = Workbook(spark, output_folder(spark, output, "simple_kpi"))
    workbooks.refresh_simple_kpi_workbook(
        read_tables(spark, data_dir, *workbooks.KPI_INPUTS), as_of, workbook
    )
    return workbook.read("progress").drop(
        "job_title", "weight", "manager_name", "last_updated_at"
    )


def kpi_sheet_export(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    layouts: workbooks.Layouts | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the KPI workbook as sorted CSV tabs and return the raw records of three tabs, headers first."""
    workbook = Workbook(spark, output_folder(spark, output, "kpi"), Csv())
    inputs = read_tables(spark, data_dir, *workbooks.KPI_INPUTS)
    workbooks.refresh_kpi_workbook(inputs, as_of, workbook, layouts=layouts)

    def read_raw_tab(tab: str) -> DataFrame:
        records = read_raw_csv(spark, workbook.path(tab), workbook.read(tab).columns)
        select_exprs = [
            name if name in _READ_BACK_COLUMNS[tab] else f"string(null) AS {name}"
            for name in _KPI_COLUMNS
        ]
        return records.selectExpr(f"'{tab}' AS tab", "position", *select_exprs)

    return append(
        run_concurrently(
            spark, [partial(read_raw_tab, tab) for tab in _READ_BACK_COLUMNS]
        )
    )


def workbook_input_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reconcile every feed with the roster, write the unmatched or ambiguous join keys, and return summary counts."""
    workbook = Workbook(spark, output_folder(spark, output, "input_audit"))
    input_audit.audit_inputs(
        read_tables(spark, data_dir, *input_audit.AUDITED_INPUTS), workbook
    )
    return workbook.read("summary")


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    review_period: str = REVIEW_PERIOD,
    checkin: Workbook | None = None,
    kpi: Workbook | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the check-in and then the KPI workbook, with one retry, and return each tab's row count."""
    checkin = checkin or Workbook(spark, output_folder(spark, output, "checkin"))
    kpi = kpi or Workbook(spark, output_folder(spark, output, "kpi"))
    inputs = read_tables(spark, data_dir, *workbooks.nightly_inputs(review_period))
    workbooks.refresh_nightly(inputs, as_of, checkin, kpi, review_period)
    reviews = (
        workbooks.review_tab(checkin)
        .read()
        .filter(F.col("review_period") == review_period)
    )
    published_tabs = [
        *[("checkin", tab, checkin.read(tab)) for tab in workbooks.CHECKIN_TABS],
        ("checkin", "review", reviews),
        *[("kpi", tab, kpi.read(tab)) for tab in workbooks.KPI_TABS],
    ]
    return append(
        df.agg(
            F.lit(workbook_name).alias("workbook"),
            F.lit(tab).alias("tab"),
            F.count("*").alias("row_count"),
        )
        for workbook_name, tab, df in published_tabs
    )
