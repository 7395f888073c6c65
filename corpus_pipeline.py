"""From raw documents to packed training sequences: language ID, line dedup, near-dedup, mixing and packing.

Each stage takes the session, the previous stage's output and the data directory. All but the last return
the ``documents`` schema. Every stage ignores extra columns and rows with a null ``doc_id``, and returns
an empty result for an empty input. A text may be of any length that fits in one task. No stage depends
on how its input is stored, so stages can also be chained directly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language import fit_language_profiles
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack, token_pieces
from tallyhouse.llm.queries import END_OF_DOCUMENT, VOCABULARY_FILE
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.tables import COLUMNS, with_merge_join_hint, read_corpus_table
from tallyhouse.llm.tokens import read_vocabulary
from tallyhouse.operators.rows import keep_first
from tallyhouse.runtime import materialise, release_materialised, scratch_tables

DOCUMENT = COLUMNS["documents"]

Weights = Mapping[str | None, float]

# The cosine similarity between a text and an unrelated language is noise, with the same standard deviation at any
# text length. Require a score three standard deviations above chance.
LANGUAGE_DIMENSIONS = 2048
MIN_LANGUAGE_SCORE = 3 / math.sqrt(LANGUAGE_DIMENSIONS)


def _select_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT).filter(F.col("doc_id").isNotNull())


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts that match none of them.

    Texts that are null or have no letters are also dropped, and very short texts may score below the threshold.
    A null ``lang`` is filled with the prediction, with ties broken alphabetically.
    Duplicate rows all contribute to the fit, and are kept or dropped together.
    """
    docs = _select_documents(docs)
    predictions = fit_language_profiles(docs, LANGUAGE_DIMENSIONS).identify(docs)
    matched = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return matched.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*DOCUMENT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, recompute ``n_chars`` and drop documents that become blank.

    The occurrence with the lowest ``doc_id`` is kept. Rows with the same ID and text count as one document,
    so they all keep the same lines.
    """
    deduplicated = remove_repeated_lines(_select_documents(docs))
    remaining = deduplicated.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each SimHash cluster, breaking ties by text."""
    docs = _select_documents(docs)
    representatives = simhash_groups(docs, shingle_words=3, max_distance=3).filter(
        "doc_id = component_id"
    )
    canonical_docs = docs.join(
        with_merge_join_hint(representatives.select("doc_id")), "doc_id", "left_semi"
    )
    return keep_first(canonical_docs, ["doc_id"], DOCUMENT[1:])


def _interleave_slots(docs: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` a ``slot`` in a Pfair ordering that preserves the source proportions.

    Slots depend only on IDs and sources, so they are deterministic regardless of storage location or layout.
    """
    with scratch_tables(docs.sparkSession) as retain:
        doc_sources = materialise(docs.select("doc_id", "source").distinct(), "members")
        slots = (
            mix_sources(doc_sources, max_share=1)
            .groupBy("doc_id")
            .agg(F.min("slot").alias("slot"))
        )
        return retain(materialise(slots, "slots"))


def _token_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``doc_tokens`` for each row, using the same tokenisation as packing."""
    chunks = token_pieces(
        docs.select("doc_id", "source", "text"),
        read_vocabulary(VOCABULARY_FILE),
        END_OF_DOCUMENT,
    )
    return materialise(
        chunks.filter("start = 0").select("doc_id", "source", "doc_tokens"),
        "token-counts",
    )


def mix_to_target_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Weights | None = None,
    by_tokens: bool = False,
) -> DataFrame:
    """Return the largest interleaved mixture of the sources that matches ``weights``.

    Weights apply to document counts, or to packed token counts with ``by_tokens``, which costs an extra pass over
    the texts. By default each source's weight is capped at 10% of the corpus. Documents with a null source are
    treated as one source. Rows with the same ID are kept or dropped together and share their lowest slot.
    """
    docs = _select_documents(docs)
    with scratch_tables(spark) as retain:
        df, size_col = (
            (_token_counts(docs), "doc_tokens") if by_tokens else (docs, None)
        )
        slots = retain(
            _interleave_slots(
                mix_sources(df, weights, max_share=0.1, size=size_col).filter(
                    "in_mixture"
                )
            )
        )
    return (
        docs.join(with_merge_join_hint(slots), "doc_id")
        .orderBy("slot", "doc_id")
        .select(*DOCUMENT)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens, in mixture order.

    Each output row is a document chunk with its token ``ids`` and its position in a sequence, as expected by
    ``tallyhouse.llm.packing.assemble_sequences``. Null text is treated as empty. Rows within a slot are
    ordered by ``doc_id``, and duplicate rows are packed once per occurrence.
    """
    docs = _select_documents(docs)
    chunks = token_pieces(
        docs.select("doc_id", "text"), read_vocabulary(VOCABULARY_FILE), END_OF_DOCUMENT
    )
    packed = pack(chunks, ["slot", "doc_id"], ranks=_interleave_slots(docs))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    weights: Weights | None = None,
    by_tokens: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet and releasing the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"weights": weights, "by_tokens": by_tokens}
            if stage is mix_to_target_weights
            else {}
        )
        with scratch_tables(spark) as retain:
            result = retain(
                materialise(stage(spark, docs, sf_dir, **stage_kwargs), name)
            )
        release_materialised(docs)
        docs = result
    return docs
