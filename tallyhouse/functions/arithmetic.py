"""Arithmetic expressions that treat infinity as a valid value and NaN as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Check whether a value is finite. Null stays null; NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnLike) -> Column:
    """Replace infinity and NaN with null."""
    return F.when(is_finite(value), as_column(value))


def ieee_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning infinity with the sign of ``x`` for ``x / 0``, and null for ``0 / 0`` or NaN."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    quotient = F.when(denominator == 0, numerator * math.inf).otherwise(
        numerator / denominator
    )
    return F.nanvl(quotient, F.lit(None))


def divide_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_down(value: ColumnLike, minimum: int = 0) -> Column:
    """Round to the nearest integer, with ties rounded down and ``minimum`` as the lower bound."""
    value = as_column(value)
    rounded = F.when(value - F.floor(value) > 0.5, F.ceil(value)).otherwise(
        F.floor(value)
    )
    return F.when(value < minimum, minimum).otherwise(rounded)


def binarize(score: ColumnLike, threshold: float = 0.75) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (as_column(score) > threshold).cast("int")


def sigmoid(logit: ColumnLike) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + F.exp(-as_column(logit)))
