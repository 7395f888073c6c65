"""Test NRA against summing full posting lists, and search against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyhouse.llm import lexical_search, queries, queries_sql
from tallyhouse.llm.nra import ImpactLists
from tallyhouse.runtime import create_small_df
from tests.llm.support import random_text, make_documents_df, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows


def make_impact_lists(posting_lists, num_documents):
    postings = np.array(
        [
            pair
            for impacts in posting_lists
            for pair in sorted(impacts.items(), key=lambda pair: -pair[1])
        ]
    )
    return ImpactLists(
        np.array([*map(len, posting_lists)]),
        postings[:, 0],
        postings[:, 1],
        num_documents,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 11), st.integers(0, 9) | st.integers(0, 999), min_size=1
        ),
        min_size=1,
    ),
    st.integers(1, 14),
    st.integers(1, 30),
)
def test_top_k_membership_ties_and_scores_are_exact(posting_lists, k, min_score):
    totals = sum(map(Counter, posting_lists[::2]), Counter())
    threshold = max(sorted([*totals.values(), *[0] * k])[-k], min_score)
    doc_ids, scores, _ = make_impact_lists(posting_lists, 12).best(
        np.arange(0, len(posting_lists), 2), k, min_score
    )
    assert dict(zip(doc_ids, scores)) == {
        doc_id: score for doc_id, score in totals.items() if score >= threshold
    }


def test_terminates_early_when_top_k_is_resolved_or_min_score_is_unreachable():
    common_term = {doc_id: 1_000 if doc_id < 2 else 10 for doc_id in range(1_000)}
    postings = make_impact_lists([{0: 5_000, 1: 4_000}, common_term], 1_000)
    term_ids = np.arange(2)
    top_k = postings.best(term_ids, k=2)
    assert (top_k.scores.tolist(), top_k.postings_read) == ([6_000, 5_000], 4)
    assert postings.best(term_ids, k=3).postings_read == 1_002
    assert postings.best(term_ids, k=3, floor=6_001).postings_read == 0


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def reference_bm25(documents, query_rows, k, k1=20, b=50):
    counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if doc_id is not None and extract_terms(text)
    ]
    n = len(counts)
    total_terms = sum(tf.total() for _, tf in counts)
    doc_freqs = Counter(t for _, tf in counts for t in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }
    for query_id, text in query_rows:
        scores, terms = [], set(extract_terms(text))
        for doc_id, tf in counts:
            length_norm = 100 - b + b * tf.total() * n // total_terms
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in terms & tf.keys()
            )
            scores += [(-score, doc_id)] * (score > 0)
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("k", "k1", "b"), [(7, 20, 50), (500, 12, 75)])
def test_edge_cases_match_reference_across_shards_and_blocks(
    spark, monkeypatch, k, k1, b
):
    for name, value in {
        "SHARD_BYTES": 4_000,
        "SHARD_DOCUMENTS": 30,
        "QUERIES_PER_BLOCK": 8,
    }.items():
        monkeypatch.setattr(lexical_search, name, value)
    texts = [
        f"All {random_text(seed, 1 + seed % 60, 'abC')}" for seed in range(200)
    ] + ["all much copied ab"] * 100
    texts += [
        "all Élan élan x 東京_😀\x00R2-d2",
        "all " + random_text(0, 50_000, "abcde"),
        "",
        None,
        " ?! ",
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "all copied"),
        (None, "copied"),
        (2**62 + 1, "all élan"),
    ]
    query_rows = [random_text(seed, 1 + seed, "aBc") for seed in range(20)]
    query_rows = [
        *enumerate(
            [
                *query_rows,
                "COPIED, copied!",
                "all",
                "élan r2 東京",
                "unheard",
                "",
                None,
                random_text(1, 5_000, "abcd"),
            ]
        )
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "term", "shard", "df", "score", "query_id"
    )
    queries_df = create_small_df(
        spark,
        [*query_rows, query_rows[3], (None, "ab")],
        "query_id bigint, text string",
    )
    index = lexical_search.build_lexical_index(documents, k1, b)
    assert set(Counter(row.is_pilot for row in index.rosters.collect())) == {
        True,
        False,
    }
    results = index.search(
        with_conflicting_columns(queries_df, "term", "doc_id", "floor", "block"), k
    )
    assert_rows(results, reference_bm25(rows, query_rows, k, k1, b))


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, None), (2, "")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, asked):
    index = lexical_search.build_lexical_index(make_documents_df(spark, rows))
    assert (
        index.search(
            create_small_df(spark, asked, "query_id bigint, text string")
        ).collect()
        == []
    )


def test_saved_index_is_self_contained_and_never_overwritten(spark, tmp_path):
    rows = [(seed, random_text(seed, 30, "abc")) for seed in range(60)]
    query_rows = [(1, random_text(3, 9, "abc")), (2, "ab ca")]
    original = lexical_search.build_lexical_index(
        make_documents_df(spark, rows), k1_tenths=12, b_percent=75
    )
    original.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        original.save(str(tmp_path))
    index = lexical_search.load_lexical_index(spark, str(tmp_path))
    assert index.scoring == original.scoring and all(
        tmp_path.name in file for file in index.lists.inputFiles()
    )
    results = index.search(
        create_small_df(spark, query_rows, "query_id bigint, text string"), k=5
    )
    assert_rows(results, reference_bm25(rows, query_rows, 5, k1=12, b=75))


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_matches(spark, data_dir),
        queries_sql.BEST_DOCUMENTS_PER_ITEM,
        data_dir,
    )
