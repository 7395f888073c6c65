"""Exact ROC and precision-recall curves for any number of distinct scores.

Only rows with a 0/1 label and a finite score are included. Higher scores indicate the positive class (1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import is_finite
from tallyhouse.functions.columns import array_literal
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ordering import ascending, running_sum, with_bucket_index
from tallyhouse.runtime import materialise

QUANTILE_ACCURACY = 10_000


def _select_valid_scores(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    valid_df = df.filter(F.col(label_col).isin(0, 1) & is_finite(score_col))
    # Adding zero normalises -0.0 to 0.0.
    return valid_df.select(
        *by,
        F.col(label_col).alias("label"),
        (F.col(score_col).cast("double") + 0.0).alias("threshold"),
    )


def threshold_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count labels at each distinct score (``ones``, ``zeros``) and at or above it (``tp``, ``fp``)."""
    per_score = _select_valid_scores(df, label_col, score_col, by).groupBy(
        *by, "threshold"
    )
    per_score = per_score.agg(
        F.expr("count_if(label = 1) AS ones"), F.expr("count_if(label = 0) AS zeros")
    )
    descending_order = ascending(-F.col("threshold"))
    return running_sum(
        materialise(per_score, "scores"),
        descending_order,
        {"tp": "ones", "fp": "zeros"},
        by,
    )


def curve_areas(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate threshold counts into ``positives``, ``negatives``, ``auc`` and ``average_precision``.

    Tied scores get half weight in the ROC AUC. Average precision is a step-wise sum, without interpolation.
    """
    return counts_df.groupBy(*by).agg(
        F.sum("ones").alias("positives"),
        F.sum("zeros").alias("negatives"),
        F.expr(
            "try_divide(sum(zeros * (tp - ones / 2)), double(sum(ones)) * sum(zeros)) AS auc"
        ),
        F.expr(
            "try_divide(sum(ones * (tp / (tp + fp))), sum(ones)) AS average_precision"
        ),
    )


def curve_points(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert threshold counts to ROC and precision-recall points, with each group's AUC and average precision."""
    counts_df = materialise(counts_df, "threshold-counts")
    return join_group_summary(counts_df, curve_areas(counts_df, by), by).selectExpr(
        *by,
        *"threshold tp fp".split(),
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
        "tp / (tp + fp) AS precision",
        *"auc average_precision".split(),
    )


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return true and false positive counts and rates at every distinct score, with the ROC AUC."""
    points_df = curve_points(threshold_counts(df, label_col, score_col, by), by)
    return points_df.select(*by, "threshold", "tp", "fp", "tpr", "fpr", "auc")


def pr_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return precision and recall at every distinct score, with the average precision."""
    points_df = curve_points(threshold_counts(df, label_col, score_col, by), by)
    return points_df.selectExpr(
        *by,
        "threshold",
        "tp + fp AS flagged_rows",
        "precision",
        "tpr AS recall",
        "average_precision",
    )


def downsampled_roc_curve(
    df: DataFrame, label_col: str, score_col: str, max_points: int = 1_000
) -> DataFrame:
    """Return exact ROC points at up to ``max_points`` thresholds, or no rows if either class is missing.

    Thresholds are per-class score quantiles, so only about ``2 / max_points`` of either class falls between
    adjacent thresholds. This also bounds the error of ``approx_auc``, regardless of class imbalance.
    """
    valid_df = _select_valid_scores(df, label_col, score_col)
    points_per_class = max_points // 2
    quantile_levels = array_literal(
        [i / points_per_class for i in range(1, points_per_class)], "double"
    )
    quantiles = F.array_append(
        F.percentile_approx("threshold", quantile_levels, QUANTILE_ACCURACY),
        F.min("threshold"),
    )
    class_quantiles = valid_df.groupBy("label").agg(quantiles).collect()
    thresholds = sorted({value for _, values in class_quantiles for value in values})
    binned_df = with_bucket_index(valid_df, "bin", F.col("threshold"), thresholds)
    quantised_df = binned_df.withColumn(
        "threshold", F.get(array_literal(thresholds, "double"), F.col("bin") - 1)
    )
    curve_df = roc_curve(quantised_df, "label", "threshold")
    return curve_df.filter(F.lit(len(class_quantiles) == 2)).selectExpr(
        "threshold", "tpr", "fpr", "auc AS approx_auc"
    )
