"""Test I-Match fingerprints against a term-by-term reference implementation."""

import math
import random
import re
import struct
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import imatch, queries
from tests.llm.support import (
    get_executed_plan,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows, read_table_rows


def hash_terms(text):
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 0), 42)
    return {
        xxhash.xxh64_intdigest(word, seed)
        for word in re.findall(r"[^\W_]+", (text or "").lower())
    }


def signed(number):
    return (number + 2**63) % 2**64 - 2**63


def reference_signature(terms):
    chained_hash = reduce(
        lambda seed, term: xxhash.xxh64_intdigest(struct.pack("<Q", term), seed),
        terms,
        42,
    )
    return signed(chained_hash) if terms else None


def reference_imatch(texts, min_idf=2.0, max_idf=8.0):
    doc_freqs = Counter(term for text in texts for term in hash_terms(text))
    lexicon = {
        term
        for term, freq in doc_freqs.items()
        if freq > 1 and min_idf <= math.log(len(texts) / freq) <= max_idf
    }
    for text in texts:
        terms = hash_terms(text)
        selected_terms = (
            terms & lexicon
            if len(terms & lexicon) >= 5
            else terms or {xxhash.xxh64_intdigest(text or "", 42)}
        )
        selected_terms = sorted(selected_terms, key=signed)
        subsets = [
            [
                term
                for term in selected_terms
                if (term >> 10 * draw) % (2 << level) == 1 << level
            ]
            for draw in range(5)
            for level in range(10)
        ]
        yield [reference_signature(subset) for subset in (selected_terms, *subsets)]


VOCABULARY = sorted(set(random_text(0, 6_000, "abcdefghijklmnoéж").split()))


def sample_words(seed, count):
    return random.Random(seed).sample(VOCABULARY, count)


@pytest.mark.parametrize(
    "most_terms", [imatch.MAX_BROADCAST_TERMS, 10], ids=["broadcast", "joined"]
)
def test_edge_cases_match_reference(spark, monkeypatch, most_terms):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", most_terms)
    texts = [
        f"The {' '.join(sample_words(seed, 150))}, and so on." for seed in range(80)
    ]
    texts += [
        texts[0].upper(),
        *[texts[1]] * 40,
        "",
        None,
        "?!",
        "...",
        "two words",
        " ".join(VOCABULARY * 20),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows),
        "term",
        "Row",
        "known_terms",
        "count",
        "id",
        "fingerprint",
    )
    fingerprinted = imatch.fit_lexicon(documents).fingerprint(documents)
    expected = zip(rows, reference_imatch([text for _, text in rows]))
    assert_rows(
        fingerprinted.select("doc_id", "fingerprint"),
        [(doc_id, fingerprint) for (doc_id, _), fingerprint in expected],
    )
    assert fingerprinted.columns == documents.columns
    assert set(collect_sorted_rows(fingerprinted, "term", "Row", "known_terms")) == {
        ("the caller's",) * 3
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(fingerprinted)
    )


def test_similarity_approximates_jaccard_at_any_length(spark):
    lexicon = imatch.fit_lexicon(
        make_documents_df(
            spark, [(i, "the " + " ".join(sample_words(i, 150))) for i in range(300)]
        )
    )
    pairs = []
    for seed in range(30):
        for size in (60, 600):
            words = sample_words(seed, 2 * size)
            for jaccard, overlap in (
                (0.0, 0),
                (1 / 3, size // 2),
                (0.9, size * 19 // 20),
            ):
                pairs.append(
                    (
                        size,
                        jaccard,
                        " ".join(words[:size]),
                        " ".join(words[size - overlap :][:size]),
                    )
                )
            # Word order, case, punctuation, common words and out-of-vocabulary words do not affect similarity.
            pairs.append(
                (
                    size,
                    1.0,
                    " ".join(words[:size]),
                    f"The {', '.join(words[:size][::-1])} xyz{seed}".upper(),
                )
            )
    pairs_df = spark.createDataFrame(
        pairs, "size int, share double, one string, other string"
    )
    pairs_df = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    estimates = collect_sorted_rows(
        pairs_df.select("size", "share", imatch.estimate_similarity("one", "other"))
    )
    assert all(
        0 <= value <= 1 and (jaccard < 1 or value == 1)
        for _, jaccard, value in estimates
    )
    for case in {row[:2] for row in estimates}:
        assert np.mean(
            [row[2] for row in estimates if row[:2] == case]
        ) == pytest.approx(case[1], abs=0.15)


def test_empty_lexicon_still_distinguishes_texts(spark):
    lexicon = imatch.fit_lexicon(make_documents_df(spark, []))
    assert (
        lexicon.size == 0
        and lexicon.fingerprint(make_documents_df(spark, [])).collect() == []
    )
    fingerprinted = lexicon.fingerprint(
        make_documents_df(spark, enumerate(["a b", "B, a", "a c", "", None]))
    )
    formatted = [
        text
        for _, text in collect_sorted_rows(
            fingerprinted.select("doc_id", imatch.format_fingerprint("fingerprint"))
        )
    ]
    assert formatted[0] == formatted[1] != formatted[2] != formatted[3] == formatted[4]
    assert all(re.fullmatch("[0-9a-f]+(:[0-9a-f]*){50}", text) for text in formatted)


def test_saved_lexicon_gives_near_duplicates_the_original_fingerprints(spark, tmp_path):
    texts = [" ".join(sample_words(seed, 150)) for seed in range(60)]
    corpus = make_documents_df(spark, enumerate(texts))
    lexicon = imatch.fit_lexicon(corpus, seed=5)
    lexicon.save(str(tmp_path))
    near_duplicates = make_documents_df(
        spark, [(doc_id, f"{text.upper()} xyz") for doc_id, text in enumerate(texts)]
    )
    fingerprinted = imatch.load_lexicon(spark, str(tmp_path)).fingerprint(
        near_duplicates
    )
    assert_rows(
        fingerprinted.drop("text"),
        collect_sorted_rows(lexicon.fingerprint(corpus).drop("text")),
    )
    # Simulate corruption by appending a duplicate term.
    lexicon.terms.limit(1).write.parquet(f"{tmp_path}/terms", mode="append")
    with pytest.raises(ValueError, match="were saved"):
        imatch.load_lexicon(spark, str(tmp_path))


def test_query_matches_reference_on_sample_data(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    expected = zip(
        [row["doc_id"] for row in rows], reference_imatch([row["text"] for row in rows])
    )
    fingerprinted = queries.document_fingerprints(spark, data_dir)
    assert_rows(fingerprinted, expected)
    # The lexicon is read directly from the subquery, not copied into every row.
    assert "array_contains(Subquery" in get_executed_plan(fingerprinted)
