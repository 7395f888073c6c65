"""File system helpers for listing output folders and safely overwriting previous output."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    """Return the file statuses matching ``pattern`` under ``folder``. Glob characters in ``folder`` are escaped."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    path, file_system = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or ()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def contains(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted base names of the paths under a folder that match a glob pattern."""
    return sorted(
        status.getPath().getName() for status in _glob(spark, folder, pattern)
    )


def touch_file(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    path, file_system = resolve_hadoop_path(spark, location)
    file_system.create(path).close()


def folder_name(name: str) -> str:
    """Validate that a tab or period name is a single safe path segment, and return it."""
    if not re.fullmatch(r"[+-]?[^\W_][\w .-]*", name):
        raise ValueError(f"{name!r} cannot name a tab or a period.")
    return name


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a file, or a non-empty folder with no markers of a complete or partial Spark write.

    This prevents a mistyped path from overwriting unrelated files.
    """
    for status in _glob(spark, path, ""):
        written_by_spark = any(
            contains(spark, path, marker)
            for marker in ("{_SUCCESS,_temporary,part-*}", "*=*/part-*")
        )
        if status.isFile() or (not written_by_spark and contains(spark, path, "*")):
            raise FileExistsError(
                f"{path} is not a table written by Spark, so it is not replaced."
            )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Check that ``path`` is safe to replace, and return a writer that fully overwrites it and adds ``_SUCCESS``."""
    check_replaceable(df.sparkSession, path)
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(path=path, **options)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(path)
