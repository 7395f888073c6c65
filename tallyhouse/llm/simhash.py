"""SimHash near-duplicate detection, using the anchor points of a covering code to find similar fingerprints.

Anchors are the codewords of the length-31 Hamming code: every 31-bit string is within one bit of exactly
one anchor. Each string is replicated to all anchors within that covering radius plus the distance threshold,
so joining on the anchor pairs it with every similar string at that string's nearest anchor.

Each half of a fingerprint is covered separately. Fingerprints within ``d`` bits have at least one half within
``d // 2``, so there are no false negatives. At a distance of three bits, a fingerprint is replicated to 31
anchors on average. An equivalent code over all 64 bits would need thousands of replicas.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, array_literal, as_column
from tallyhouse.llm.batches import one_by_one
from tallyhouse.llm.components import with_components
from tallyhouse.llm.tables import with_merge_join_hint
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.runtime import materialise, scratch_tables

HASH_SEED = 42

PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1

# Fingerprints with the same nearest anchor are compared in blocks of roughly this size.
BLOCK_SIZE = 256

# Matches up to 256 KiB of text, extended to the end of the current word.
_WHOLE_WORDS = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words: list[bytes] = []
    n_words = 0
    for chunk in _WHOLE_WORDS.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, n_words + len(new_words)
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
    if 0 < n_words < shingle_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in _hash_shingles(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()


def simhash(text: ColumnLike, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text or b"", shingle_words)
                for text in one_by_one(texts)
            ],
            pa.int64(),
        )

    return fingerprints(as_column(text).cast("binary"))


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``radius`` set bits that map its strings to codewords."""
    flip_masks: list[list[int]] = [[] for _ in range(2**PARITY_BITS)]
    for n_flips in range(radius + 1):
        for bits in combinations(range(CODE_BITS), n_flips):
            flip_masks[reduce(operator.xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flip_masks


def _syndrome(bits: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits, which is 0 for codewords."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> k & 1)
        for k in range(PARITY_BITS)
    ]
    return reduce(
        operator.add,
        [
            F.bit_count(bits.bitwiseAND(mask)) % 2 * 2**k
            for k, mask in enumerate(parity_masks)
        ],
    )


def explode_anchors(nodes: DataFrame, radius: int) -> DataFrame:
    """Replicate each ``node`` and ``fingerprint`` to every ``anchor`` within ``radius`` bits of either half."""
    half_bits = F.expr(
        f"shiftrightunsigned(fingerprint, 32 * half) & {2**CODE_BITS - 1}"
    )
    flip_masks = array_literal(_flips_by_syndrome(radius), "array<bigint>")[
        _syndrome(F.col("string"))
    ]
    return (
        nodes.select(
            "node", "fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
        )
        .withColumn("string", half_bits)
        .withColumn("flip", F.explode(flip_masks))
        .selectExpr("2 * (string ^ flip) + half AS anchor", "node", "fingerprint")
    )


def find_similar_fingerprints(
    nodes: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each matched ``node`` with lists of lower-id ``neighbours`` within Hamming distance ``max_distance``.

    For a skewed anchor, the indexed fingerprints are hashed into blocks and Spark splits the probe side,
    so no row holds more than one block and no single task processes the entire anchor.
    """
    indexed = explode_anchors(nodes, COVERING_RADIUS)
    skewed = (
        indexed.groupBy("anchor")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    blocks = (
        skew_safe_lookup(indexed, skewed, ["anchor"])
        .groupBy(
            "anchor", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block")
        )
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("residents"))
    )

    def is_match(candidate: Column) -> Column:
        distance = F.bit_count(
            candidate["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        )
        return (candidate["node"] < F.col("node")) & (distance <= max_distance)

    probes = explode_anchors(nodes, COVERING_RADIUS + max_distance // 2)
    # Force a sort-merge join: the planner estimates size from the stored fingerprints, but each has dozens of replicas.
    matches = skew_safe_lookup(
        probes, with_merge_join_hint(blocks), ["anchor"], "inner"
    ).filter(F.exists("residents", is_match))
    return matches.select(
        "node", F.filter("residents", is_match)["node"].alias("neighbours")
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Fingerprints are linked when their Hamming distance is at most ``max_distance``. They are deduplicated
    first, so exact duplicates add no search cost. Null and empty texts have fingerprint 0 and are linked
    normally. Duplicate rows are preserved. A row with a null id gets the component of its fingerprint, or
    null if no row with an id shares that fingerprint. Other columns are ignored, and empty input produces
    empty output. Text length is limited only by what fits in one task.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 7 bits."
        )
    with scratch_tables(documents.sparkSession) as retain:
        hashed = documents.select(
            F.col("doc_id").cast("long"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
        hashed = retain(materialise(hashed, "fingerprints"))
        nodes = (
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
        )
        nodes = materialise(nodes, "distinct-fingerprints")
        groups = with_components(
            nodes, find_similar_fingerprints(nodes, max_distance, block_size)
        ).drop("node")
        groups = retain(materialise(groups, "fingerprint-groups"))
    return skew_safe_lookup(
        hashed, with_merge_join_hint(groups), ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")
