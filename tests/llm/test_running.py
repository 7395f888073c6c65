"""Test the CLI, invalid UTF-8 handling and recovery from lost shuffle output."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.language import fit_language_profiles
from tallyhouse.llm.packing import token_pieces
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.llm.tokens import read_vocabulary
from tests.support import assert_rows, collect_sorted_rows, read_table_rows


def test_cli_saves_result(spark, data_dir, tmp_path):
    main(["formatted_turns", "--data", data_dir, "--save", f"{tmp_path}/turns"])
    assert spark.read.parquet(f"{tmp_path}/turns").count() == len(
        read_table_rows(data_dir, "conversations")
    )


def test_invalid_bytes_are_read_as_replacement_characters(spark):
    def collect_results(text_expr):
        documents = spark.range(1).selectExpr("'xx' AS lang", f"{text_expr} AS text")
        return (
            collect_sorted_rows(
                fit_language_profiles(documents).identify(documents),
                "lang_pred",
                "score",
            ),
            collect_sorted_rows(documents.select(text_statistics("text"))),
            collect_sorted_rows(
                token_pieces(documents, read_vocabulary(queries.VOCABULARY_FILE), 1)
            ),
        )

    # Synthetic text with an invalid UTF-8 byte between two letters.
    assert collect_results("cast(X'61FF62' AS string)") == collect_results("'a\ufffdb'")


@pytest.mark.parametrize(
    "query",
    [queries.text_near_duplicates, queries.packed_pieces, queries.nearest_neighbours],
)
def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, data_dir, monkeypatch, query
):
    expected = collect_sorted_rows(query(spark, data_dir))
    original_write = DataFrameWriter.parquet

    def drop_shuffle_output_and_cache():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def write_after_block_loss(*args, **kwargs):
        drop_shuffle_output_and_cache()
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_block_loss)
    result = query(spark, data_dir)
    assert_rows(result, expected)
    drop_shuffle_output_and_cache()
    assert_rows(result, expected)
