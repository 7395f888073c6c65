"""Storage formats for tabs: Parquet for downstream processing, or CSV with display headers for spreadsheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.sinks.folders import glob_names
from tallyhouse.sinks.text_files import LOSSLESS_CSV, read_written_csv

# Established report headers that differ from the title-cased column name.
DISPLAY_HEADERS = {
    "row_no": "No",
    "external_id": "Employee ID",
    "job_title": "Position Name",
    "salary_level": "Job Level / Grade",
    "job_role": "Category",
    "update_state": "Status Progress",
    "mtd_update": "MtD Update",
    "week_of_month": "Week",
    "month_name": "Month",
}
_ACRONYMS = {"id", "kpi"}


@dataclass(frozen=True)
class TabLayout:
    """Display settings for a tab: sort columns and a mapping of column names to display headers.

    Prefix a sort column with ``-`` for descending order.
    """

    order: Sequence[str] = ()
    headers: Mapping[str, str] = field(default_factory=dict)


DEFAULT_LAYOUT = TabLayout()


@dataclass(frozen=True)
class Parquet:
    """Preserves column names and types. Rows are not sorted because Spark does not preserve order on read."""

    def laid_out(self, layout: TabLayout) -> Parquet:
        """Return this format unchanged, since layouts do not apply to Parquet."""
        return self

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since Parquet does not use display headers."""
        return df

    def partitioned(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Rebalance for a partitioned write, so small partitions yield few files and large ones span many tasks."""
        return df.hint("rebalance", partition_col)

    def save(self, writer: DataFrameWriter) -> None:
        """Execute the write as Parquet."""
        writer.format("parquet").save()

    def stored_schema(self, spark: SparkSession, path: str) -> StructType:
        """Return the schema from the Parquet file metadata."""
        return spark.read.parquet(path).schema

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str | None = None,
    ) -> DataFrame:
        """Read the table with its original column names."""
        return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Csv:
    """Writes non-partition columns with display headers, which ``headers`` can override.

    Rows are range-partitioned and sorted by ``order``, both within each file and across files in file name order.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()

    def laid_out(self, layout: TabLayout) -> Csv:
        return Csv({**self.headers, **layout.headers}, layout.order or self.order)

    def _header(self, column: str, partition_col: str | None) -> str:
        if column == partition_col:
            return column
        words = [
            word.upper() if word in _ACRONYMS else word.capitalize()
            for word in column.split("_")
        ]
        return {**DISPLAY_HEADERS, **self.headers}.get(column, " ".join(words))

    def labelled(self, df: DataFrame, partition_col: str | None = None) -> DataFrame:
        sort_keys = [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order
        ]
        sorted_df = df.orderBy(*sort_keys) if sort_keys else df
        return sorted_df.toDF(
            *[self._header(column, partition_col) for column in df.columns]
        )

    def partitioned(self, df: DataFrame, partition_col: str) -> DataFrame:
        if self.order:
            return Csv(self.headers, (partition_col, *self.order)).labelled(
                df, partition_col
            )
        return self.labelled(df, partition_col).hint("rebalance", partition_col)

    def save(self, writer: DataFrameWriter) -> None:
        writer.format("csv").options(**LOSSLESS_CSV).save()

    def stored_schema(self, spark: SparkSession, path: str) -> StructType:
        raise ValueError(f"Reading the CSV files in {path} needs their schema.")

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str | None = None,
    ) -> DataFrame:
        display_schema = StructType(
            [
                StructField(self._header(f.name, partition_col), f.dataType)
                for f in schema
            ]
        )
        return (
            read_written_csv(spark, path, display_schema)
            .to(display_schema)
            .toDF(*schema.names)
        )


TabFormat = Parquet | Csv
PARQUET = Parquet()


def read_with_partition_overrides(
    spark: SparkSession,
    tab_format: TabFormat,
    path: str,
    override_paths: Sequence[str],
    schema: StructType,
    partition_col: str | None = None,
) -> DataFrame:
    """Read the table at ``path``, replacing matching partitions with those found in each of ``override_paths``."""
    df = tab_format.read(spark, path, schema, partition_col)
    for override_path in override_paths:
        for column, _, value in (
            name.partition("=") for name in glob_names(spark, override_path, "*=*")
        ):
            df = df.filter(~F.col(column).eqNullSafe(value))
        df = df.unionByName(
            tab_format.read(spark, override_path, schema, partition_col)
        )
    return df
