"""Run saved SQL queries with named parameters on Spark."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import append
from tallyhouse.periods import calendar_year, history_to_date, month_to_date

REPORTING_PERIODS = {
    "to_date": history_to_date,
    "month_to_date": month_to_date,
    "year": calendar_year,
}


class SavedQueryError(RuntimeError):
    """Raised when a saved query cannot run with the given tables and parameters."""


def run_query(
    spark: SparkSession,
    text: str,
    parameters: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run SQL in which ``:name`` is a parameter and ``{name}`` is one of the given tables.

    Values are bound, never interpolated into the SQL. A query that cannot be planned raises
    ``SavedQueryError`` immediately; Spark raises data errors later, when an action evaluates the result.
    """
    try:
        return spark.sql(text, args=dict(parameters or {}), **tables)
    except KeyError as error:
        raise SavedQueryError(f"The saved query needs the table {error}.") from error
    except PySparkException as error:
        raise SavedQueryError(f"The saved query failed: {error}") from error


def run_for_periods(
    spark: SparkSession, text: str, as_of: date, **tables: DataFrame
) -> DataFrame:
    """Run a query once per reporting period and union the results, labelled by a ``period`` column.

    Each period's first and last day are bound to ``:start_day`` and ``:end_day``.
    """
    period_dfs = []
    for period_name, get_period in REPORTING_PERIODS.items():
        period = get_period(as_of)
        result_df = run_query(
            spark,
            text,
            {"start_day": period.first_day, "end_day": period.last_day},
            **tables,
        )
        period_dfs.append(result_df.select(F.lit(period_name).alias("period"), "*"))
    return append(period_dfs)
