"""Test the quality classifier's components against reference formulas and check its held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    score_quality,
)
from tallyhouse.llm.text_statistics import STATISTICS, CHUNK_CHARACTERS, text_statistics
from tallyhouse.runtime import create_small_df
from tests.llm.support import random_text, make_documents_df, with_conflicting_columns
from tests.support import collect_records, collect_sorted_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_fit_matches_max_min_formula(label_counts):
    positives, totals = np.array(
        [(n_pos, n_pos + n_neg) for n_pos, n_neg in label_counts]
    ).T

    def positive_rate(low, high):
        return positives[low : high + 1].sum() / totals[low : high + 1].sum()

    size = len(label_counts)
    expected = [
        max(
            min(positive_rate(low, high) for high in range(i, size))
            for low in range(i + 1)
        )
        for i in range(size)
    ]
    assert fit_isotonic(positives, totals) == pytest.approx(expected)


def test_text_statistics_match_known_values(spark):
    texts = make_documents_df(
        spark, [(1, "Go go go #42\n\nFine, then.\nFine, then."), (2, None)]
    )
    (_, values), (_, null_text_values) = collect_sorted_rows(
        texts.select("doc_id", text_statistics("text"))
    )
    expected = {
        "log_words": math.log(9),
        "upper_case_share": 3 / 22,
        "digit_share": 2 / 29,
        "symbol_share": 1 / 29,
        "short_word_share": 4 / 8,
        "echoed_word_share": 1 / 8,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: values[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert null_text_values == [0.0] * len(STATISTICS)


def test_chunked_statistics_match_full_text_statistics(spark):
    # Synthetic text with duplicate lines more than a chunk apart and a run of one word longer than a chunk.
    passage = "".join(random_text(line, 10) + ".\n" for line in range(5_000))
    text = passage * 3 + "echo " * 60_000
    words, encoded = text.split(), text.encode()
    assert len(passage) > CHUNK_CHARACTERS
    ((values,),) = collect_sorted_rows(
        make_documents_df(spark, [(1, text)]).select(
            text_statistics("text").alias("values")
        )
    )
    expected = {
        "log_words": math.log1p(210_000),
        "vocabulary_growth": math.log2(1 + len(set(words))) / math.log2(1 + 210_000),
        "echoed_word_share": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        )
        / 210_000,
        "repeated_line_share": 10_000 / 15_001,
        "finished_line_share": 15_000 / 15_001,
        "compression_ratio": len(zlib.compress(encoded, 1)) / len(encoded),
    }
    assert {name: values[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected, rel=1e-12
    )


def test_distributed_fit_matches_ridge_solution_and_calibrated_scores(spark):
    points = np.random.default_rng(2).normal(size=(300, len(STATISTICS)))
    labels = (np.abs(points[:, 0]) < 0.7).astype(int)
    rows = zip(range(300), points.tolist(), labels.tolist())
    examples = create_small_df(
        spark, rows, "doc_id bigint, statistics array<double>, label int"
    ).repartition(5)
    model = fit_quality_model(examples, n_features=40, penalty=0.5)
    features = model.features(points)
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + np.eye(40) / 2, features.T @ labels)
    )
    assert (np.diff(model.probabilities) >= 0).all()

    folds = np.array(
        collect_sorted_rows(examples.selectExpr("doc_id", "pmod(xxhash64(doc_id), 3)"))
    )[:, 1]
    oof_scores = np.empty(300)
    for fold in range(3):
        x = features[folds != fold]
        y = labels[folds != fold]
        oof_scores[folds == fold] = features[folds == fold] @ np.linalg.solve(
            x.T @ x + np.eye(40) / 2, x.T @ y
        )
    knots, knot_indices = np.unique(
        oof_scores.clip(-1, 2).round(3), return_inverse=True
    )
    cum_positives, cum_totals = (
        np.append(0, np.cumsum(np.bincount(knot_indices, weights)))
        for weights in (labels, None)
    )
    # Max-min formula: the isotonic fit at i is the max over start <= i of the min over end >= i of the interval mean.
    rates = [
        max(
            min(
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_totals[i + 1 :] - cum_totals[start])
            )
            for start in range(i + 1)
        )
        for i in range(len(knots))
    ]
    expected = np.interp(features @ model.weights, knots, rates)
    scored = collect_sorted_rows(examples.select("doc_id", model.score("statistics")))
    assert [score for _, score in scored] == pytest.approx(expected)


def test_scoring_handles_edge_case_rows(spark):
    # Even IDs are synthetic prose and odd IDs are synthetic spam.
    rows = [
        (i, "BUY!! " * (20 + i) if i % 2 else random_text(i, 20 + 5 * i) + ".")
        for i in range(60)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, rows[0][1]),
        rows[1],
        (102, random_text(1, 100_000)),
    ]
    label_rows = [
        *[(i, 1 - i % 2) for i in range(50)],
        (0, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows + edge_cases),
        "label",
        "score",
        "statistics",
        "fold",
    )
    labels = with_conflicting_columns(
        create_small_df(spark, label_rows, LABELS_SCHEMA), "label"
    )
    scores = collect_sorted_rows(score_quality(documents, labels), "doc_id", "score")
    by_id = dict(scores)
    assert len(scores) == 65 and all(0 <= score <= 1 for _, score in scores)
    assert by_id[100] == pytest.approx(by_id[101]) and by_id[None] == pytest.approx(
        by_id[0]
    )
    assert [by_id[i] >= 0.5 for i in range(60)] == [i % 2 == 0 for i in range(60)]


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1)], 1.0)])
def test_score_is_constant_with_no_labels_or_single_class(spark, known, score):
    scored = score_quality(
        make_documents_df(spark, [(1, "a text"), (2, None)]),
        create_small_df(spark, known, LABELS_SCHEMA),
    )
    assert collect_sorted_rows(scored, "score") == [(score,)] * 2


def test_scoring_handles_empty_input(spark):
    assert (
        score_quality(
            make_documents_df(spark, []),
            create_small_df(spark, [(1, 1)], LABELS_SCHEMA),
        ).collect()
        == []
    )


def test_held_out_accuracy_stays_high_when_held_out_labels_are_flipped(
    spark, data_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    corrupted_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_ids)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored = collect_records(queries.quality_scores(spark, str(tmp_path)))
    assert len(scored) == len(read_table_rows(data_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored)
    held_out_rows = [row for row in scored if row["doc_id"] in held_out_ids]
    assert all(row["held_out"] for row in held_out_rows)
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [(row["score"] - true_labels[row["doc_id"]]) ** 2 for row in held_out_rows]
        )
        <= 0.05
    )
