"""Feature profiles, dataset splits and evaluation metrics for precomputed scores and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import is_finite, sigmoid, binarize
from tallyhouse.models import curves, metrics
from tallyhouse.operators.aggregates import column_moments
from tallyhouse.operators.sampling import balanced_folds, random_split
from tallyhouse.plans.defaults import FOLD_SEED, FOLDS, SPLIT_SEED
from tallyhouse.runtime import create_small_df
from tallyhouse.sources.tables import SAMPLE_FEATURES, read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binary_samples")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each feature column."""
    return column_moments(_read_samples(spark, data_dir), SAMPLE_FEATURES)


def random_holdout(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return a reproducible random split that holds out exactly 20% of the samples for testing."""
    return random_split(
        _read_samples(spark, data_dir).select("sample_id"), "sample_id", seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled samples to five shuffled folds, stratified by label."""
    labelled_df = (
        _read_samples(spark, data_dir)
        .select("sample_id", "label")
        .filter("label IS NOT NULL")
    )
    return balanced_folds(labelled_df, "sample_id", FOLDS, seed, stratify="label")


def grade_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and accuracy of each earlier term grade as a predictor of the final grade, per school."""
    pairs_df = read_table(spark, data_dir, "students").unpivot(
        ["school", "g3"], ["g1", "g2"], "predictor", "guess"
    )
    return (
        pairs_df.dropna(subset=["g3", "guess"])
        .groupBy("school", "predictor")
        .agg(
            F.count("*").alias("row_count"),
            metrics.rmse("g3", "guess").alias("rmse"),
            metrics.accuracy("g3", "guess").alias("accuracy"),
        )
    )


def grade_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of final grades against second-term grades, including zero-count cells."""
    return metrics.confusion_matrix(read_table(spark, data_dir, "students"), "g3", "g2")


def grade_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for the second-term grade as a predictor of the final grade."""
    return metrics.classification_report(
        read_table(spark, data_dir, "students"), "g3", "g2"
    )


def score_roc_curve(
    spark: SparkSession, data_dir: str, *, score: str = "x1"
) -> DataFrame:
    """Compute a score's exact ROC curve, with one point per threshold, and its AUC."""
    return curves.roc_curve(_read_samples(spark, data_dir), "label", score)


def score_roc_curve_approx(
    spark: SparkSession, data_dir: str, *, score: str = "x1"
) -> DataFrame:
    """Compute a score's ROC curve, downsampled for plotting while preserving its AUC."""
    return curves.downsampled_roc_curve(_read_samples(spark, data_dir), "label", score)


def score_pr_curve(
    spark: SparkSession, data_dir: str, *, score: str = "x1"
) -> DataFrame:
    """Compute a score's exact precision-recall curve and its average precision."""
    return curves.pr_curve(_read_samples(spark, data_dir), "label", score)


def _scores_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = _read_samples(spark, data_dir).filter("label IN (0, 1)")
    return labelled_df.unpivot("label", SAMPLE_FEATURES, "scorer", "score").filter(
        is_finite("score")
    )


def _include_missing_scorers(results_df: DataFrame) -> DataFrame:
    """Add a zero-count row for each scorer that has no valid input rows."""
    scorers_df = create_small_df(
        results_df.sparkSession, [(name,) for name in SAMPLE_FEATURES], "scorer string"
    )
    return scorers_df.join(results_df, "scorer", "left").fillna({"row_count": 0})


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 30 scorers by exact ROC AUC and average precision."""
    counts_df = curves.threshold_counts(
        _scores_by_scorer(spark, data_dir), "label", "score", ["scorer"]
    )
    metrics_df = curves.curve_areas(counts_df, ["scorer"]).selectExpr(
        "scorer",
        "positives + negatives AS row_count",
        "auc AS roc_auc",
        "if(negatives > 0, average_precision, null) AS average_precision",
    )
    return _include_missing_scorers(metrics_df)


def scorer_log_loss(
    spark: SparkSession, data_dir: str, *, cut: float = 0.75
) -> DataFrame:
    """Compute log loss and accuracy at probability threshold ``cut`` for the 30 scorers, treating scores as logits."""
    probabilities_df = _scores_by_scorer(spark, data_dir).withColumn(
        "p", sigmoid("score")
    )
    metrics_df = probabilities_df.groupBy("scorer").agg(
        F.count("*").alias("row_count"),
        metrics.log_loss("label", F.array(1 - F.col("p"), "p")).alias("log_loss"),
        metrics.accuracy("label", binarize("p", cut)).alias("accuracy"),
    )
    return _include_missing_scorers(metrics_df)
