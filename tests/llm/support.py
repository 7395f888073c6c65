"""Synthetic corpora and brute-force reference implementations for testing the operators."""

import random
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.queries import VOCABULARY_FILE
from tallyhouse.llm.tokens import read_vocabulary
from tallyhouse.runtime import create_small_df


def random_text(seed, num_words, alphabet="etaoinshrdlu"):
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame from (doc_id, text) pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("the caller's") for name in names})


def reference_components(nodes, edges):
    """Map each node to its connected component by propagating the minimum id until convergence."""
    component = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component[src] != component[dst]:
                component[src] = component[dst] = min(component[src], component[dst])
                changed = True
    return component


def reference_simhash(text, shingle_size=3):
    """Compute the SimHash of a text one bit at a time."""
    words = (text or "").encode().lower().split()
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def fingerprint_components(fingerprints, max_distance=3):
    """Find connected components of an id-to-fingerprint mapping by pairwise Hamming distance."""
    pairs = fingerprints.items()
    edges = [
        (a, b)
        for a, x in pairs
        for b, y in pairs
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


@cache
def tokenizer(name=VOCABULARY_FILE):
    return Tokenizer.from_str(read_vocabulary(name))


def reference_token_ids(text, name=VOCABULARY_FILE):
    """Return a text's token ids by calling the tokenizer directly."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
