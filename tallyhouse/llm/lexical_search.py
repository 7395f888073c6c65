"""Ranked lexical search: exact integer BM25 over an impact-sorted index, queried with NRA (No Random Access).

The index is split into shards of a few thousand documents. Each shard is inverted within its input partition, so
building the index needs no shuffle, and even a term found in every document has only one short posting list per
shard. Scores always use corpus-wide statistics.

A search joins query terms to their posting lists and cogroups them by shard and query block. NRA finds the top k
documents in each shard, and Spark merges the results. A sample of *pilot* shards is searched first. Their k-th best
score is a lower bound for the remaining shards, which terminate early once none of their documents can reach it.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    list_lengths,
    list_values,
    find_run_starts,
)
from tallyhouse.llm.nra import ImpactLists
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, scratch_tables, create_small_df

# A shard ends at this many documents, or with the text that takes it over this many bytes.
SHARD_DOCUMENTS = 1 << 14
SHARD_BYTES = 16 << 20

# Approximate number of queries that a task runs against one shard.
QUERIES_PER_BLOCK = 1024

# The shards of every Nth partition are pilot shards.
PILOT_SAMPLE_INTERVAL = 16

_IMPACT_SCALE = 1_000_000

# Maps A-Z to a-z, and every non-alphanumeric ASCII character to a space.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_POSTINGS_SCHEMA = "term string, df int, documents array<smallint>, impacts array<int>"
_SCORING_SCHEMA = "k1_tenths int, b_percent int, filled bigint, terms bigint"
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score bigint"


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenise non-null texts, returning each token's text index and the tokens, including duplicates."""
    _, offsets, content = pa.concat_arrays([texts]).buffers()
    normalised = pa.py_buffer(content.to_pybytes().translate(_NORMALISATION_TABLE))
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalised])
    )
    is_term = pc.binary_length(tokens.values).to_numpy() > 0
    return np.repeat(np.arange(len(texts), dtype=np.int32), list_lengths(tokens))[
        is_term
    ], tokens.values.filter(is_term)


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        target_bytes = sizes.sum() // math.ceil(sizes.sum() / SHARD_BYTES or 1) + 1
        starts = find_run_starts(
            (np.cumsum(sizes) - sizes) // target_bytes,
            np.arange(len(batch)) // SHARD_DOCUMENTS,
        )
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def _select_texts(rows: DataFrame, id_column: str) -> DataFrame:
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return rows.select(F.col(id_column).cast("long"), text.alias("text")).dropna()


def _count_documents_and_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches):
        doc_indices, _ = _tokenise(shard["text"])
        yield pa.record_batch(
            {"filled": [len(find_run_starts(doc_indices))], "terms": [len(doc_indices)]}
        )


def _tokenise_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for queries in _split_into_shards(batches):
        query_indices, terms = _tokenise(queries["text"])
        yield pa.record_batch(
            {"query_id": queries["query_id"].take(query_indices), "term": terms}
        )


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 parameters and corpus statistics: ``filled`` counts documents with terms, and ``terms`` counts all tokens."""

    k1_tenths: int
    b_percent: int
    filled: int
    terms: int

    def invert(self, texts: pa.Array) -> pa.Table:
        """Build a shard's posting lists: for each term, zero-based document indices sorted by descending impact."""
        doc_indices, terms = _tokenise(texts)
        num_docs = len(texts)
        encoded = terms.dictionary_encode()
        lengths = np.bincount(doc_indices, minlength=num_docs).tolist()
        norms = (
            100
            - self.b_percent
            + np.array(
                [n and self.b_percent * n * self.filled // self.terms for n in lengths]
            )
        )
        term_doc_keys, tf = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * num_docs + doc_indices,
            return_counts=True,
        )
        term_ids, posting_docs = np.divmod(term_doc_keys, num_docs)
        impact = (
            1000
            * _IMPACT_SCALE
            * tf
            // (1000 * tf + self.k1_tenths * norms[posting_docs])
        )
        sorted_keys = np.sort(
            (term_ids * (_IMPACT_SCALE + 1) - impact) * num_docs + posting_docs
        )
        impact = -(sorted_keys // num_docs) % (_IMPACT_SCALE + 1)
        doc_freq = np.bincount(term_ids)
        return pa.table(
            {
                "term": encoded.dictionary,
                "df": doc_freq.astype(np.int32),
                "documents": to_list_array(
                    (sorted_keys % num_docs).astype(np.int16), doc_freq
                ),
                "impacts": to_list_array(impact.astype(np.int32), doc_freq),
            }
        )


def _search_shard(posting_lists: pa.Table, shard_docs: pa.Table, k: int) -> pa.Table:
    """Return the shard's top ``k`` documents for each query that matches any of the posting lists."""
    doc_ids = list_values(shard_docs["doc_ids"])
    lengths = list_lengths(posting_lists["documents"])
    weighted_impacts = list_values(posting_lists["impacts"]) * np.repeat(
        posting_lists["weight"].to_numpy(), lengths
    )
    postings = ImpactLists(
        lengths, list_values(posting_lists["documents"]), weighted_impacts, len(doc_ids)
    )
    queries = pc.list_flatten(posting_lists["askers"])
    query_ids, min_scores = (
        pc.struct_field(queries, name).to_numpy() for name in ("query_id", "floor")
    )
    list_ids = np.repeat(
        np.arange(len(posting_lists)), list_lengths(posting_lists["askers"])
    )
    order = query_ids.argsort()
    hits = [(doc_ids[:0],) * 3]
    for query_rows in np.split(order, find_run_starts(query_ids[order]))[1:]:
        documents, scores, _ = postings.best(
            list_ids[query_rows], k, min_scores[query_rows[0]]
        )
        top_k = np.lexsort((doc_ids[documents], -scores))[:k]
        hits.append(
            (
                np.full(len(top_k), query_ids[query_rows[0]]),
                doc_ids[documents[top_k]],
                scores[top_k],
            )
        )
    return pa.table([*map(np.concatenate, zip(*hits))], ["query_id", "doc_id", "score"])


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Each task applies the limit locally before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index. ``lists`` holds postings by shard and term; ``rosters`` holds each shard's ``doc_ids``."""

    lists: DataFrame
    rosters: DataFrame
    scoring: BM25Scoring

    def search(self, queries: DataFrame, k: int = 50) -> DataFrame:
        """Return the exact top ``k`` documents with a positive score for each query (``query_id``, ``text``).

        The result has ``query_id``, a one-based ``rank``, ``doc_id`` and ``score``; ties go to the smaller id. A score
        is the sum of weight times impact over the query's distinct terms. With N documents that have terms, a term
        with document frequency df has weight floor(1000 ln((2N + 2) / (2df + 1))).

        A query returns no rows if its id is null, it matches nothing or the index is empty. Rows with the same id
        are combined into one query with all their terms. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("At least one document must be asked for.")
        queries = _select_texts(queries, "query_id")
        blocks = queries.count() // QUERIES_PER_BLOCK + 1
        idf = F.floor(
            1000 * F.log(float(2 * self.scoring.filled + 2) / (2 * F.sum("df") + 1))
        )
        with scratch_tables(queries.sparkSession) as retain:
            terms = materialise(
                queries.mapInArrow(
                    _tokenise_queries, "query_id bigint, term string"
                ).distinct(),
                "asked",
            )
            matched_postings = skew_safe_lookup(
                self.lists, terms.select("term").distinct(), ["term"], "left_semi"
            )
            weights = (
                matched_postings.groupBy("term")
                .agg(idf.alias("weight"))
                .filter("weight > 0")
            )
            terms = materialise(
                skew_safe_lookup(terms, weights, ["term"], "inner"), "weighted-terms"
            )
            pilot_hits = self._hits(
                terms.withColumn("floor", F.lit(1)), blocks, k, pilots=True
            )
            pilot_hits = materialise(_top_k_hits(pilot_hits, k), "pilot-hits")
            min_scores = pilot_hits.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            other_hits = self._hits(
                skew_safe_lookup(terms, min_scores, ["query_id"]).fillna({"floor": 1}),
                blocks,
                k,
                pilots=False,
            )
            return retain(
                materialise(
                    _top_k_hits(other_hits.union(pilot_hits.drop("rank")), k), "hits"
                )
            )

    def save(self, path: str) -> None:
        """Save the index so later runs can search without the texts. Fail without changes if one already exists.

        The scoring table is written last, so a partially written index cannot be loaded.
        """
        scoring = create_small_df(
            self.lists.sparkSession, [astuple(self.scoring)], _SCORING_SCHEMA
        )
        for name, table in (
            ("lists", self.lists),
            ("rosters", self.rosters),
            ("scoring", scoring),
        ):
            table.write.parquet(
                f"{path}/{name}", mode="errorifexists", compression="zstd"
            )

    def _hits(
        self, query_terms: DataFrame, blocks: int, k: int, pilots: bool
    ) -> DataFrame:
        def search_shard(posting_lists: pa.Table, shard_docs: pa.Table) -> pa.Table:
            return _search_shard(posting_lists, shard_docs, k)

        by_block = query_terms.groupBy(
            F.pmod(F.hash("query_id"), blocks).alias("block"), "term", "weight"
        )
        # Materialise for accurate size statistics, so a small set of terms is joined without shuffling the index.
        terms = materialise(
            by_block.agg(F.collect_list(F.struct("query_id", "floor")).alias("askers")),
            "block-terms",
        )
        posting_lists, shard_docs = (
            table.filter(F.col("is_pilot") == pilots)
            for table in (self.lists, self.rosters)
        )
        posting_lists = skew_safe_lookup(posting_lists, terms, ["term"], "inner").drop(
            "term", "df", "is_pilot"
        )
        shard_docs = shard_docs.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )
        keys = ["shard", "block"]
        return (
            posting_lists.groupBy(keys)
            .cogroup(shard_docs.groupBy(keys))
            .applyInArrow(search_shard, _HITS_SCHEMA)
        )


def load_lexical_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index saved at ``path``. It keeps its original shards regardless of the cluster."""
    scoring, *tables = (
        spark.read.parquet(f"{path}/{name}") for name in ("scoring", "lists", "rosters")
    )
    return LexicalIndex(*tables, BM25Scoring(*scoring.first()))


def build_lexical_index(
    documents: DataFrame, k1_tenths: int = 20, b_percent: int = 50
) -> LexicalIndex:
    """Index every term in ``text``, without truncation. The input is scanned twice, first for corpus statistics.

    A term is a maximal run of ASCII alphanumeric or non-ASCII characters, with only A-Z lower-cased. Given N
    documents that have terms and L tokens in total, a document with n tokens has the length norm
    m = 100 - b + b n N div L, and a term with frequency tf in it has the impact 10^9 tf div (1000 tf + k1 m).

    A null text has no terms, and rows with a null ``doc_id`` are skipped. Every other row is a separate document,
    even if its id is duplicated. Other columns are ignored. A text may be of any length that fits in one task.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1 must not be negative, and b lies between 0 and 100 percent."
        )
    texts = _select_texts(documents, "doc_id")
    totals = (
        texts.mapInArrow(_count_documents_and_terms, "filled bigint, terms bigint")
        .groupBy()
        .sum()
        .first()
    )
    scoring = BM25Scoring(k1_tenths, b_percent, *(total or 0 for total in totals))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(_split_into_shards(batches)):
            shard_docs = pa.table(
                {"doc_ids": to_list_array(shard["doc_id"], [len(shard)])}
            )
            rows = pa.concat_tables(
                [scoring.invert(shard["text"]), shard_docs], promote_options="default"
            )
            rows = rows.append_column(
                "shard", pa.repeat(partition_id << 32 | shard_index, len(rows))
            )
            yield from rows.append_column(
                "is_pilot",
                pa.repeat(partition_id % PILOT_SAMPLE_INTERVAL == 0, len(rows)),
            ).to_batches()

    schema = (
        f"{_POSTINGS_SCHEMA}, doc_ids array<bigint>, shard bigint, is_pilot boolean"
    )
    index_rows = materialise(texts.mapInArrow(index_partition, schema), "lexical-index")
    doc_ids_by_shard = materialise(
        index_rows.filter("df IS NULL").select("shard", "is_pilot", "doc_ids"),
        "lexical-rosters",
    )
    return LexicalIndex(
        index_rows.filter("term IS NOT NULL").drop("doc_ids"), doc_ids_by_shard, scoring
    )
