"""Helpers for reading a directory as a stream and processing it with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime import materialise, scratch_tables
from tallyhouse.sources.tables import schema_of


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema."""
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def start_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or changed rows, resuming from the checkpoint in ``folder``.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query stops after processing all available data.
    Scratch tables materialised during a batch are deleted when that batch ends.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(process_with_cleanup).trigger(**trigger).start()


def start_stateful_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``start_batch_query`` on a stateful stream, materialising each batch so ``process_batch`` can reuse it.

    Batches are passed in the caller's session because a stateful query's own session has adaptive query
    execution (AQE) disabled.
    """

    def process_materialised_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            materialise(batch_df, "changes", session=stream_df.sparkSession), batch_id
        )

    return start_batch_query(stream_df, process_materialised_batch, folder, interval)
