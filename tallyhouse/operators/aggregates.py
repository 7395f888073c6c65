"""Grouped aggregations. All use map-side partial aggregation, so skewed groups add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import finite_or_null
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.labels import collapse_other_labels
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.runtime import create_small_df


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's non-null values with their ``count`` and their ``rank`` by descending frequency.

    Ties share a rank. Only the distinct counts are ranked, and n rows have at most sqrt(2n) of those.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(*by, column).count()
    higher_counts_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("ties").over(higher_counts_window), F.lit(0)) + 1
    tie_counts = counts.groupBy(*by, "count").agg(F.count("*").alias("ties"))
    return join_group_summary(
        counts, tie_counts.select(*by, "count", rank.alias("rank")), [*by, "count"]
    )


def bucket_counts(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    other_label: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a count column per label. ``other_label`` counts all other values and nulls."""
    bucket = collapse_other_labels(column, labels, other_label)
    return df.groupBy(*by).agg(
        *[F.count_if(bucket == name).alias(name) for name in (*labels, other_label)]
    )


def pivot_mean(
    df: DataFrame,
    by: Sequence[str],
    pivot_column: str,
    value_column: str,
    levels: Mapping[Any, str],
) -> DataFrame:
    """Return one row per group with the mean value for each pivot level. ``levels`` maps levels to output names."""
    means = [
        F.avg(F.when(F.col(pivot_column) == level, F.col(value_column))).alias(name)
        for level, name in levels.items()
    ]
    return df.groupBy(*by).agg(*means)


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its finite and missing value counts, mean and sample standard deviation."""
    values = df.selectExpr(
        f"posexplode(array({', '.join(f'double({quoted(name)})' for name in columns)}))"
    )
    finite = finite_or_null("col")
    profile = values.groupBy("pos").agg(
        F.count(finite).alias("value_count"),
        (F.count("*") - F.count(finite)).alias("missing_count"),
        F.avg(finite).alias("mean"),
        F.stddev_samp(finite).alias("sample_std"),
    )
    features = create_small_df(
        df.sparkSession, enumerate(columns), "pos int, feature string"
    )
    return (
        features.join(profile, "pos", "left")
        .drop("pos")
        .fillna(0, ["value_count", "missing_count"])
    )


def product_sums(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the upper triangle of each group's X'X as rows of ``term_i``, ``term_j`` and ``product_sum``.

    This uses one aggregate per column pair and suits a few dozen columns. Use a matrix product for wide vectors.
    """
    terms = [f"double({quoted(name)})" for name in columns]
    cells = ", ".join(
        f"struct({i} AS term_i, {j} AS term_j, sum({terms[i]} * {terms[j]}) AS product_sum)"
        for i, j in combinations_with_replacement(range(len(terms)), 2)
    )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({cells})").alias("_cells"))
        .select(*by, F.inline("_cells"))
    )
