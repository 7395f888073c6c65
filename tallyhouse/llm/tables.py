"""Corpus table definitions and the training/holdout split of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import require_columns

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read ``columns`` from ``<data_dir>/<table>.parquet``, defaulting to those declared in ``COLUMNS``."""
    selected = columns or COLUMNS[table]
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), selected, table
    ).select(*selected)


def held_out() -> Column:
    """Return a predicate for the third of documents held out from training, selected by a checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a materialised table with one row per document.

    Such a table grows with the corpus, but compresses so well that the planner could mistakenly broadcast it.
    """
    return df.hint("merge")
