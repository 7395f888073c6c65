"""Joins structured so that adaptive query execution (AQE) can split skewed keys. None forces a broadcast.

Spark splits a skewed partition only if both sides come directly from a shuffle, no downstream operator relies on
the join's partitioning, and the skew is not on the right of a left join. A plain join can easily violate one of these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.rows import rename_columns


def _forget_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression that hides their partitioning from the optimiser."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Skewed keys are split even if the lookup table is aggregated on the join keys, or if an aggregate, window or
    join on those keys follows.
    """
    return _forget_partitioning(
        df.join(_forget_partitioning(lookup_df, keys), list(keys), how), keys
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join that tolerates key skew on the *right* side.

    The result is the union of an inner join and a left anti join against the right side's distinct keys.
    """
    unmatched_df = skew_safe_lookup(
        left, right.select(*keys).distinct(), keys, "left_anti"
    )
    return left.join(right, list(keys)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join ``summary``, which has one row per group, using null-safe equality on the group columns.

    Without group columns the summary is a single row, which is attached as a scalar subquery.
    """
    if not by:
        summary_struct = summary.select(F.struct("*")).scalar()
        return df.withColumn("_summary", summary_struct).select(
            *map(quoted, df.columns), "_summary.*"
        )
    key_aliases = {name: f"_their_{name}" for name in by}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(rename_columns(summary, key_aliases), join_conditions, "left").drop(
        *key_aliases.values()
    )
