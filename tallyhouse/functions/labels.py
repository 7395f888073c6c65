"""Expressions that map values and conditions to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column


def case_when(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions are treated as false."""
    label = F.when(*cases[0])
    for condition, value in cases[1:]:
        label = label.when(condition, value)
    return label.otherwise(default)


def recode(value: ColumnLike, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping`` and leave all others unchanged."""
    value = as_column(value)
    return case_when(
        [(value == old, new) for old, new in mapping.items()], default=value
    )


def collapse_other_labels(
    label: ColumnLike, known_labels: Sequence[str], other_label: str
) -> Column:
    """Replace any label not in ``known_labels``, including null, with ``other_label``."""
    label = as_column(label)
    return F.when(label.isin(*known_labels), label).otherwise(other_label)


def binary_label(
    text: ColumnLike, positive_values: Sequence[str], negative_values: Sequence[str]
) -> Column:
    """Map ``positive_values`` to 1, ``negative_values`` to 0 and anything else to null."""
    text = as_column(text)
    return case_when(
        [(text.isin(*positive_values), 1), (text.isin(*negative_values), 0)]
    )
