"""Tests for classification metrics and ROC and precision-recall curves, using hand-computed expected values."""

import math

import numpy as np
import pytest

from tallyhouse.models import curves, metrics
from tallyhouse.plans import evaluation
from tallyhouse.runtime import create_small_df
from tests.support import assert_rows, collect_sorted_rows, read_table_rows

SCORES_SCHEMA = "label int, score double"


def test_roc_and_pr_curves_match_expected_values(spark):
    invalid_rows = [(None, 0.5), (2, 0.5), (1, math.nan), (1, math.inf), (0, None)]
    scores_df = create_small_df(
        spark, [(0, 0.2), (1, 0.3), (0, 0.6), (1, 0.9), *invalid_rows], SCORES_SCHEMA
    )
    roc = [
        (0.9, 1, 0, 0.5, 0.0),
        (0.6, 1, 1, 0.5, 0.5),
        (0.3, 2, 1, 1.0, 0.5),
        (0.2, 2, 2, 1.0, 1.0),
    ]
    assert_rows(
        curves.roc_curve(scores_df, "label", "score"), [(*point, 0.75) for point in roc]
    )
    pr = [
        (0.9, 1, 1.0, 0.5),
        (0.6, 2, 0.5, 0.5),
        (0.3, 3, 2 / 3, 1.0),
        (0.2, 4, 0.5, 1.0),
    ]
    assert_rows(
        curves.pr_curve(scores_df, "label", "score"), [(*point, 5 / 6) for point in pr]
    )


def test_signed_zeros_share_a_threshold_and_ties_count_half(spark):
    scores_df = create_small_df(spark, [(0, 0.0), (1, -0.0)], SCORES_SCHEMA)
    assert_rows(
        curves.roc_curve(scores_df, "label", "score"), [(0.0, 1, 1, 1.0, 1.0, 0.5)]
    )


def test_curves_with_missing_class(spark):
    scores_df = create_small_df(spark, [(0, 1.0)], SCORES_SCHEMA)
    assert_rows(
        curves.roc_curve(scores_df, "label", "score"), [(1.0, 0, 1, None, 1.0, None)]
    )
    assert_rows(
        curves.pr_curve(scores_df, "label", "score"), [(1.0, 1, 0.0, None, None)]
    )
    for degenerate_df in (scores_df, scores_df.limit(0)):
        assert (
            curves.downsampled_roc_curve(degenerate_df, "label", "score").count() == 0
        )


def assert_coarse_curve(points, labels, scores):
    positives = np.sort(scores[labels == 1])
    negatives = np.sort(scores[labels == 0])
    negatives_below = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    thresholds = {point[0] for point in points}
    assert len(thresholds) == len(points) <= 1_000 and min(thresholds) == scores.min()
    for threshold, tpr, fpr, auc in points:
        assert (tpr, fpr) == pytest.approx(
            ((positives >= threshold).mean(), (negatives >= threshold).mean())
        )
        assert auc == pytest.approx(negatives_below.mean() / len(negatives), abs=0.003)


def test_downsampled_roc_curve_on_binary_samples(spark, tables):
    rows = [
        (row["label"], row["x1"]) for row in read_table_rows(tables, "binary_samples")
    ]
    valid_rows = np.array(
        [row for row in rows if None not in row and math.isfinite(row[1])]
    )
    assert_coarse_curve(
        collect_sorted_rows(evaluation.score_roc_curve_approx(spark, tables)),
        *valid_rows.T,
    )


def test_downsampled_roc_curve_with_rare_class_just_above_many_tied_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.002).astype(int)
    scores = np.where(
        labels == 1,
        rng.random(20_000) * 1e-6,
        rng.normal(size=20_000) * (rng.random(20_000) < 0.5),
    )
    scores_df = create_small_df(
        spark, zip(labels.tolist(), scores.tolist()), SCORES_SCHEMA
    )
    assert_coarse_curve(
        collect_sorted_rows(curves.downsampled_roc_curve(scores_df, "label", "score")),
        labels,
        scores,
    )


def test_grouped_metrics_when_a_class_has_no_true_positives(spark):
    df = create_small_df(
        spark,
        [("m", 0, 0), ("m", 0, 1), ("m", 0, 0), ("m", None, 5), ("n", 1, 1)],
        "model string, y int, p int",
    )
    assert_rows(
        metrics.confusion_matrix(df, "y", "p", ["model"]),
        [
            ("m", 0, 0, 2),
            ("m", 0, 1, 1),
            ("m", 1, 0, 0),
            ("m", 1, 1, 0),
            ("n", 1, 1, 1),
        ],
    )
    assert_rows(
        metrics.classification_report(df, "y", "p", ["model"])
        .filter("model = 'm'")
        .drop("model"),
        [
            ("0", 1.0, 2 / 3, 0.8, 3),
            ("1", 0.0, 0.0, 0.0, 0),
            ("macro", 0.5, 1 / 3, 0.4, 3),
            ("weighted", 1.0, 2 / 3, 0.8, 3),
            ("accuracy", 2 / 3, 2 / 3, 2 / 3, 3),
        ],
    )
    assert_rows(
        metrics.binary_summary(df.dropna(), "y", "p", ["model"]),
        [
            ("m", 3, 0, 0, 1, 0, 2, 2 / 3, 0.0, 0.0, 0.0),
            ("n", 1, 1, 1, 0, 0, 0, 1.0, 1.0, 1.0, 1.0),
        ],
    )
    assert metrics.classification_report(df.limit(0), "y", "p").count() == 0


def test_log_loss_is_finite_when_true_class_has_zero_probability(spark):
    df = create_small_df(
        spark,
        [(1, [1.0, 0.0]), (0, [0.5, 0.5]), (None, [0.5, 0.5])],
        "y int, p array<double>",
    )
    assert_rows(
        df.agg(metrics.log_loss("y", "p")), [((math.log(1e7) + math.log(2)) / 2,)]
    )
