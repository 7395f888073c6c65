"""Document fingerprinting using I-Match with randomised lexicons, built entirely from Spark SQL functions.

The *lexicon* contains the terms whose inverse document frequency (IDF) is within a range: common words carry little
information, and the rarest are often noise. A *signature* is the hash of a text's sorted distinct terms within a
lexicon (Chowdhury et al., 2002). Changing one term changes it, so a fingerprint also includes signatures for
random subsets of the lexicon (Kolcz, Chowdhury and Alspector, 2004). Each *draw* splits the lexicon into a half,
a quarter, an eighth and so on. The more similar two texts are, the larger the subsets on which their signatures
match, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.llm.tables import unique_column_name
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, scratch_tables, create_small_df

TERM = r"[\p{L}\p{M}\p{N}]+"

# Each halving in each draw uses one bit of a term's 64-bit hash.
DRAWS = 5
HALVINGS = 10

# With fewer lexicon terms than this, signatures of unrelated texts would collide.
MIN_TERMS = 5

# Lexicons with up to this many terms (about 12 bytes each) are broadcast. Larger ones are joined.
MAX_BROADCAST_TERMS = 1_000_000
_TERMS_PER_SLOT = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def _hash_terms(text: str, seed: int) -> Column:
    """Tokenise the text and return the hashes of its distinct lowercase terms."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), 0)
    return F.array_distinct(
        F.transform(words, lambda word: F.xxhash64(F.lit(seed), word))
    )


def _compute_signatures(terms: Column) -> Column:
    """Return the hash of all the sorted terms, followed by one hash per subset (null for an empty subset)."""
    empty_array = F.array().cast("array<bigint>")

    def split_and_hash(acc: Column, bit: Column) -> Column:
        def filter_by_bit(bit_value: int) -> Column:
            return F.filter(acc["rest"], lambda term: F.getbit(term, bit) == bit_value)

        return F.struct(
            filter_by_bit(0).alias("rest"),
            F.array_append(acc["hashes"], F.xxhash64(filter_by_bit(1))).alias("hashes"),
        )

    def hash_subsets(draw_index: int) -> Column:
        bits = F.sequence(
            F.lit(draw_index * HALVINGS), F.lit((draw_index + 1) * HALVINGS - 1)
        )
        return F.aggregate(
            bits,
            F.struct(terms.alias("rest"), empty_array.alias("hashes")),
            split_and_hash,
        )["hashes"]

    hashes = F.concat(F.array(F.xxhash64(terms)), *map(hash_subsets, range(DRAWS)))
    return F.transform(
        hashes,
        lambda signature: F.when(signature != F.xxhash64(empty_array), signature),
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms within the IDF range. ``terms`` has ``size`` rows of ``term`` (hashed with ``seed``) and ``idf``."""

    terms: DataFrame
    size: int
    seed: int

    def _looked_up(self, documents: DataFrame, terms: Column, name: str) -> DataFrame:
        """Add each document's lexicon terms, broadcasting a hash table via a scalar subquery to avoid a shuffle."""
        num_buckets = self.size // _TERMS_PER_SLOT + 1
        buckets = self.terms.groupBy(F.pmod("term", num_buckets).alias("id")).agg(
            F.collect_list("term").alias("terms")
        )
        sorted_buckets = F.sort_array(F.collect_list(F.struct("id", "terms")))["terms"]
        hash_table = (
            self.terms.sparkSession.range(num_buckets)
            .join(buckets, "id", "left")
            .agg(sorted_buckets)
            .scalar()
        )
        matched_terms = F.filter(
            terms,
            lambda term: F.array_contains(F.col(name)[F.pmod(term, num_buckets)], term),
        )
        return documents.withColumn(name, hash_table).withColumn(name, matched_terms)

    def _joined(self, documents: DataFrame, terms: Column, name: str) -> DataFrame:
        id_col = unique_column_name(documents, "row")
        with_ids = materialise(
            documents.withColumn(id_col, F.monotonically_increasing_id()), "texts"
        )
        matched_terms = skew_safe_lookup(
            with_ids.select(id_col, F.explode(terms).alias("term")),
            self.terms,
            ["term"],
            "left_semi",
        )
        return with_ids.join(
            matched_terms.groupBy(id_col).agg(F.collect_list("term").alias(name)),
            id_col,
            "left",
        ).drop(id_col)

    def fingerprint(
        self, documents: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add column ``name`` with each full text's signatures: first for the whole lexicon, then for each subset.

        Texts with equal first signatures are near duplicates; ``estimate_similarity`` scores all other pairs. A text
        with fewer than five lexicon terms falls back to all its terms, and one with no terms to its exact content.
        Null text is treated as empty. Identical texts get identical fingerprints, even if unseen during fitting.

        All rows are returned, including duplicates, and empty input gives empty output. Other columns are
        preserved, but an existing ``name`` column is replaced. A text may be of any length that fits in one task.
        """
        terms = _hash_terms(text, self.seed)
        matched_col = unique_column_name(documents, "known_terms")
        content_hash = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
        fallback = _let(
            terms,
            lambda all_terms: F.when(F.size(all_terms) > 0, all_terms).otherwise(
                content_hash
            ),
        )
        selected_terms = F.when(
            F.array_size(matched_col) >= MIN_TERMS, F.col(matched_col)
        ).otherwise(fallback)
        match_terms = (
            self._looked_up if self.size <= MAX_BROADCAST_TERMS else self._joined
        )
        return (
            match_terms(documents, terms, matched_col)
            .withColumn(name, _let(F.sort_array(selected_terms), _compute_signatures))
            .drop(matched_col)
        )

    def save(self, path: str) -> None:
        """Write the lexicon as Parquet tables. Fail without making changes if one already exists at ``path``.

        Fingerprints are only comparable when built from the same lexicon, so later texts must use the saved one.
        """
        metadata = create_small_df(
            self.terms.sparkSession,
            [(self.size, self.seed)],
            "size bigint, seed bigint",
        )
        for name, table in (("terms", self.terms), ("head", metadata)):
            table.write.parquet(f"{path}/{name}", mode="errorifexists")


def load_lexicon(spark: SparkSession, path: str) -> Lexicon:
    """Load the lexicon at ``path``. Raise ``ValueError`` if its term count has changed since it was saved."""
    metadata, terms = (
        spark.read.parquet(f"{path}/{name}") for name in ("head", "terms")
    )
    lexicon = Lexicon(terms, *metadata.first())
    if (actual_size := terms.count()) != lexicon.size:
        raise ValueError(
            f"The lexicon at {path} has {actual_size:,} terms, but {lexicon.size:,} were saved."
        )
    return lexicon


def fit_lexicon(
    documents: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0, seed: int = 0
) -> Lexicon:
    """Build a lexicon of the terms in ``text`` whose IDF, ln(rows / document frequency), is in the inclusive range.

    The defaults cover terms in about 1 in 7 to 1 in 3,000 rows. As the bounds are relative, the lexicon has at most
    3,000 times the terms of an average text, regardless of corpus size. Terms found in only one row are excluded.
    All rows count, including null texts and duplicates, and empty input gives an empty lexicon. Counts are
    aggregated map-side before the shuffle, so a term that appears in every text does not become a hot key.
    """
    if min_idf > max_idf:
        raise ValueError("The band must not end below its start.")
    texts = documents.select("text")
    doc_freqs = (
        texts.select(F.explode(_hash_terms("text", seed)).alias("term"))
        .groupBy("term")
        .count()
    )
    term_idfs = doc_freqs.filter("count > 1").select(
        "term", F.log(texts.count() / F.col("count")).alias("idf")
    )
    with scratch_tables(documents.sparkSession) as retain:
        terms = retain(
            materialise(
                term_idfs.filter(F.col("idf").between(min_idf, max_idf)), "lexicon"
            )
        )
    return Lexicon(terms, terms.count(), seed)


def estimate_similarity(fingerprint: ColumnLike, other: ColumnLike) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms from their fingerprints.

    Texts with similarity J match on about log2(1 / (1 - J)) subsets per draw. This is solved for J and
    normalised so that only identical fingerprints score 1.
    """

    def estimate(predicate: Callable[[Column, Column], Column]) -> Column:
        return 1 - F.pow(
            0.5,
            F.size(
                F.filter(F.zip_with(fingerprint, other, predicate), lambda flag: flag)
            )
            / DRAWS,
        )

    return estimate(lambda a, b: a == b) / estimate(
        lambda a, b: F.coalesce(a, b).isNotNull()
    )


def format_fingerprint(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as colon-separated hex signatures, leaving empty subsets blank."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda signature: F.hex(signature)), ":", ""
        )
    )
