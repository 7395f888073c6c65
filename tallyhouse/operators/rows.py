"""Helpers for validating and renaming columns, and for filtering and deduplicating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Raise ``MissingColumnsError`` if a required column is missing, before anything is computed or written."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that names can be swapped or reused."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def exclude_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows where the column contains a match for the regular expression. Nulls are kept."""
    return df.filter(F.col(column).isNull() | ~F.col(column).rlike(pattern))


def split_on_missing(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: rows where the numeric column is null or NaN, and the remaining rows."""
    is_missing = F.col(column).isNull() | F.isnan(column)
    return df.filter(is_missing), df.filter(~is_missing)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys are treated as equal.

    Spark applies a ``row_number() = 1`` filter inside each map task before the shuffle, so a key with
    millions of duplicates shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
