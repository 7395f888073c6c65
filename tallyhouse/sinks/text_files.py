"""CSV and tab-separated exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.operators.rows import rename_columns
from tallyhouse.runtime import materialise
from tallyhouse.sinks.folders import glob_paths, overwrite_writer

# Spark's defaults trim spaces, escape with backslashes and drop microseconds. A fixed line separator
# also prevents the reader from converting CRLF to LF inside a quoted field.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite ``path`` with ``df`` as standard CSV, renaming columns according to ``headers``."""
    overwrite_writer(rename_columns(df, headers or {}), path).format("csv").options(
        **LOSSLESS_CSV
    ).save()


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, matching columns by position. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_CSV, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV directory as strings, numbering records across files in ``position``, with a single header at 0."""
    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    records = (
        spark.read.schema(schema)
        .options(**LOSSLESS_CSV | {"header": "false"}, multiLine=True)
        .csv(path)
    )
    # Each file is read sequentially by a single task, so the generated IDs follow record order within a file.
    records = records.select("*", F.col("_metadata.file_name").alias("_file"))
    records = materialise(
        records.withColumn("_record", F.monotonically_increasing_id()), "records"
    )
    first_file = min(
        (
            part_path.rpartition("/")[2]
            for part_path in glob_paths(spark, path, "part-*")
        ),
        default="",
    )
    extra_headers = (
        records.filter(F.col("_file") != first_file)
        .groupBy("_file")
        .agg(F.min("_record").alias("_record"))
    )
    single_header_df = records.join(extra_headers, ["_file", "_record"], "left_anti")
    return number_rows(
        single_header_df, ascending("_file", "_record"), name="position"
    ).drop("_file", "_record")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and return the data read back from the files."""
    write_csv(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def write_predictions(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless TSV. Fails without modifying anything if the path exists."""
    df.write.mode("errorifexists").csv(path, sep="\t")
