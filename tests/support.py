"""Test helpers for building small inputs and comparing results."""

import math
import zlib
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.runtime import create_small_df
from tallyhouse.sources.tables import schema_of

# Per table: the non-nullable columns, and whether duplicate rows are allowed.
TABLE_CONSTRAINTS = {
    "employees": ({"user_id", "org"}, False),
    "goal_totals": ({"user_id", "org", "period_year"}, False),
    "activity_counts": ({"user_id", "org", "period_start"}, True),
    "goals": ({"row_id", "goal_id", "org"}, False),
    "review_assignments": ({"cycle_id", "org", "review_period"}, True),
    "cycle_answers": ({"cycle_id", "cycle_kind", "org", "reviewee_id"}, True),
    "posts": ({"post_id", "org", "fetched_at"}, True),
    "students": ({"student_id"}, False),
    "binary_samples": ({"sample_id"}, False),
    "garment_images": ({"image_id", "image_set"}, False),
    "ledger_calls": ({"company_id", "seq", "call_name", "sender", "logged_at"}, True),
    "ledger_cuts": ({"cut_id"}, False),
    "landed_files": ({"file_id", "feed", "path", "landed_at"}, False),
}
# In these tables, rows with the same key are duplicates.
DEDUP_KEYS = {"posts": ("post_id", "fetched_at"), "ledger_calls": ("company_id", "seq")}


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy all tables, injecting nulls, special float values and duplicates within each table's constraints."""
    for name, (non_nullable, allow_duplicates) in TABLE_CONSTRAINTS.items():
        rng, table = np.random.default_rng(zlib.crc32(name.encode())), pq.read_table(
            f"{source_dir}/{name}.parquet"
        )
        if name in DEDUP_KEYS:
            keys = zip(*[table[column].to_pylist() for column in DEDUP_KEYS[name]])
            table = table.take(
                list({key: index for index, key in enumerate(keys)}.values())
            )
        indices = np.arange(len(table))
        rate = 0.001 if name == "binary_samples" else 0.01
        for position, field in enumerate(table.schema):
            if field.name not in non_nullable:
                column = table[position].take(
                    pa.array(indices, mask=rng.random(len(indices)) < rate)
                )
                if pa.types.is_floating(field.type):
                    special_values = rng.choice(
                        [math.nan, math.inf, -math.inf, -0.0], len(indices)
                    )
                    column = pc.if_else(
                        rng.random(len(indices)) < rate, special_values, column
                    )
                table = table.set_column(position, field.with_nullable(True), column)
        duplicates = rng.choice(indices, len(indices) // 20 if allow_duplicates else 0)
        (target_dir / f"{name}.parquet").mkdir()
        for part, part_indices in enumerate(
            np.array_split(rng.permutation(np.concatenate([indices, duplicates])), 3)
        ):
            pq.write_table(
                table.take(part_indices),
                target_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(target_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_input_df(spark, table_name: str, rows: list[dict], **defaults) -> DataFrame:
    """Build an input DataFrame from partial rows, filling missing columns from ``defaults`` or with null."""
    schema = schema_of(table_name)
    assert all(set(row) | set(defaults) <= set(schema.names) for row in rows)
    return create_small_df(
        spark,
        [[{**defaults, **row}.get(name) for name in schema.names] for row in rows],
        schema,
    )


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter("raise_error('made-up failure for the test') IS NULL")


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_records(df: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, in no particular order."""
    return _to_arrow(df).to_pylist()


def _sort_key(value):
    """Build a sort key for nulls and mixed types. Exact values compare first so float error cannot reorder rows."""
    if isinstance(value, tuple):
        return [
            _sort_key(item)
            for item in sorted(value, key=lambda item: isinstance(item, (float, list)))
        ]
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, round(value, 7)) if value == value else (1, [])
    return (0,) if value is None else (3, type(value).__name__, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_records(df.select(*columns) if columns else df)
        ),
        key=_sort_key,
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or left != left
            and right != right
        )
    return left == right


def assert_rows(df: DataFrame | pa.Table, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match the expected tuples, including duplicates and ignoring order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _values_match(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches the SQL query's columns, types and rows."""
    actual = _to_arrow(result)
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert expected.num_rows > 0
    assert_rows(actual, (row.values() for row in expected.to_pylist()))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
