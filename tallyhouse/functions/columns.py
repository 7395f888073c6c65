"""Helpers for column references and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it contains spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
