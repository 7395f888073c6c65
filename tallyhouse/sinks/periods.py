"""Report storage partitioned by period, so one month can be overwritten without affecting the others."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime import as_schema
from tallyhouse.sinks.folders import contains, folder_name, overwrite_writer
from tallyhouse.sinks.formats import PARQUET, TabFormat, read_with_partition_overrides
from tallyhouse.sinks.staging import staged, resolve_table_paths


@dataclass(frozen=True)
class PeriodStore:
    """A table at ``path``, partitioned by a string column. A failed write leaves all partitions unchanged."""

    spark: SparkSession
    path: str
    column: str = "period"
    tab_format: TabFormat = PARQUET

    def replace(self, period: str, df: DataFrame) -> None:
        """Overwrite the partition for ``period`` with ``df``. An empty DataFrame clears the partition."""
        partition_dir = f"{self.column}={folder_name(period)}"
        df = self.tab_format.labelled(df.drop(self.column))
        with staged(self.spark, self.path) as staging_dir:
            self.tab_format.save(overwrite_writer(df, f"{staging_dir}/{partition_dir}"))

    def replace_present(self, df: DataFrame) -> None:
        """Overwrite only the periods present in ``df``, using dynamic partition overwrite."""
        writer = (
            self.tab_format.partitioned(df, self.column)
            .write.partitionBy(self.column)
            .mode("overwrite")
        )
        self.tab_format.save(
            writer.options(path=self.path, partitionOverwriteMode="dynamic")
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all periods. ``schema`` is required for CSV, or if the store might have no data files."""
        path, overrides = resolve_table_paths(self.spark, self.path)
        if overrides and not contains(self.spark, path, "*=*"):
            path, *overrides = overrides
        if not schema:
            # Partition type inference would otherwise read a period such as "2022" as a number.
            *data_fields, _ = self.tab_format.stored_schema(self.spark, path)
            schema = StructType(data_fields).add(self.column, "string")
        return read_with_partition_overrides(
            self.spark, self.tab_format, path, overrides, as_schema(schema), self.column
        )
