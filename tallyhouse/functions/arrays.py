"""Expressions over feature vectors, pixels and class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, array_literal, as_column


def argmax(values: ColumnLike) -> Column:
    """Return the zero-based index of the first maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def lookup_class_name(index: ColumnLike, class_names: Sequence[str]) -> Column:
    """Return the name for a class index, or null if the index is out of range."""
    return F.get(array_literal(class_names, "string"), as_column(index))


def with_bias(features: ColumnLike) -> Column:
    """Prepend a bias term of 1 to the feature vector."""
    return F.array_prepend(features, 1.0)


def one_hot(index: ColumnLike, size: int, element_type: str = "float") -> Column:
    """One-hot encode a zero-based index as ``size`` elements. A null or out-of-range index gives all zeros."""
    # Every one-hot vector is a slice of the same constant array, which has a single 1 in the middle.
    template = array_literal([0] * size + [1] + [0] * size, element_type)
    return F.slice(
        template, size + 1 - F.greatest(F.least(index, F.lit(size)), F.lit(-1)), size
    )


def scale_pixels(pixels: ColumnLike, divisor: float = 255.0) -> Column:
    """Scale pixel values to floats between 0 and 1."""
    return F.transform(pixels, lambda pixel: (pixel / divisor).cast("float"))
