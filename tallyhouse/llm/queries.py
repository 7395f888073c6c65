"""Predefined corpus queries, each taking a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.embedding_dedup import embedding_groups
from tallyhouse.llm.graph_search import build_index
from tallyhouse.llm.imatch import fit_lexicon
from tallyhouse.llm.language import fit_language_profiles
from tallyhouse.llm.lexical_search import build_lexical_index
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.merkle import build_manifest
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack, token_pieces
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.tables import held_out, read_corpus_table
from tallyhouse.llm.tokens import read_vocabulary
from tallyhouse.runtime import repartition_small_scan

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def _read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(
            spark, data_dir, "documents", "doc_id", "text", *extra_columns
        )
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its duplicate group and its keep flag."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus and return each cleaned document with removal counts."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    n_spans = F.size("removed_spans").cast("long")
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed", n_spans.alias("n_spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_quality(_read_texts(spark, data_dir), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a balanced mixture, with each source's weight capped at 10% of the corpus."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "source")
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its component's smallest id, linking at Hamming distance <= 3."""
    groups = simhash_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = token_pieces(
        _read_texts(spark, data_dir),
        read_vocabulary(VOCABULARY_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(pieces).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on the training split."""
    documents = _read_texts(spark, data_dir, "lang")
    predictions = fit_language_profiles(documents.filter(~held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def formatted_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation turn as segments with loss flags, and report whether its role order is valid."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return build_index(embeddings).search(queries, k=10, exclude_own_id=True)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures, using a lexicon fitted on the full corpus."""
    texts = _read_texts(spark, data_dir)
    return fit_lexicon(texts).fingerprint(texts).drop("text")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in the Merkle manifest of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_manifest(documents).verify(documents)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical score for each benchmark item, to detect possible contamination."""
    items = read_corpus_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return (
        build_lexical_index(_read_texts(spark, data_dir))
        .search(items, k=50)
        .withColumnRenamed("query_id", "item_id")
    )
