"""Versioned table snapshots, for jobs that overwrite their own input and cannot rebuild it by rerunning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import as_schema, create_small_df
from tallyhouse.sinks.folders import glob_paths, replace_table

_VERSION_DIGITS = 10


@dataclass(frozen=True)
class Snapshots:
    """A versioned table. Only the latest snapshot with a ``_SUCCESS`` marker is read; older ones can be expired."""

    spark: SparkSession
    path: str
    schema: str

    def _newest(self) -> str | None:
        success_markers = glob_paths(self.spark, self.path, "[0-9]*/_SUCCESS")
        return success_markers[-1].split("/")[-2] if success_markers else None

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if none exists."""
        if latest_version := self._newest():
            return self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{latest_version}"
            )
        return create_small_df(self.spark, [], self.schema)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot. It can safely be derived from the current one."""
        latest_version = self._newest()
        next_version = (
            int(latest_version[:_VERSION_DIGITS]) + 1 if latest_version else 0
        )
        replace_table(
            df.to(as_schema(self.schema)),
            f"{self.path}/{next_version:0{_VERSION_DIGITS}d}",
        )
