"""Evaluation metrics and classification reports. Functions that take ``group_cols`` report per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import divide_or_zero
from tallyhouse.functions.arrays import lookup_class_name
from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.operators.ordering import ascending, number_rows

# Probabilities are clipped to [epsilon, 1 - epsilon] so that cross-entropy is always finite.
PROBABILITY_EPSILON = 1e-7


def rmse(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = as_column(prediction).cast("double") - as_column(label)
    return F.sqrt(F.avg(error * error))


def accuracy(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return an aggregate expression for the fraction of predictions that equal the label."""
    return F.avg((as_column(label) == as_column(prediction)).cast("double"))


def log_loss(label: ColumnLike, probabilities: ColumnLike) -> Column:
    """Return an aggregate expression for the mean cross-entropy, given an array of class probabilities."""
    true_class_prob = F.get(probabilities, as_column(label))
    clipped = F.least(
        F.greatest(true_class_prob, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return F.avg(F.when(true_class_prob.isNotNull(), -F.log(clipped)))


def _count_confusion_cells(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str]
) -> DataFrame:
    valid_df = df.dropna(subset=[label, prediction])
    keys = [
        *group_cols,
        F.col(label).alias("true_class"),
        F.col(prediction).alias("predicted_class"),
    ]
    return valid_df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows by true and predicted class, filling missing combinations with zero."""
    counts_df = _count_confusion_cells(df, label, prediction, group_cols)
    classes = F.array_union(
        F.collect_set("true_class"), F.collect_set("predicted_class")
    )
    zero_counts_df = (
        counts_df.groupBy(*group_cols)
        .agg(classes.alias("classes"))
        .select(*group_cols, F.explode("classes").alias("true_class"), "classes")
        .select(
            *group_cols,
            "true_class",
            F.explode("classes").alias("predicted_class"),
            F.lit(0).alias("row_count"),
        )
    )
    grouped = counts_df.unionByName(zero_counts_df).groupBy(
        *group_cols, "true_class", "predicted_class"
    )
    return grouped.agg(F.sum("row_count").alias("row_count"))


def _class_metrics(
    true_positives: str, predicted_count: ColumnLike, support: str
) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(true_positives, predicted_count),
        "recall": divide_or_zero(true_positives, support),
        "f1": divide_or_zero(
            2 * F.col(true_positives), as_column(predicted_count) + F.col(support)
        ),
    }


def classification_report(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus ``macro``, ``weighted`` and ``accuracy`` rows."""
    # Each confusion matrix cell adds to the support of its true class and the prediction count of its predicted class.
    counts_expr = """stack(2, true_class, row_count, 0L, if(true_class = predicted_class, row_count, 0L),
                        predicted_class, 0L, row_count, 0L) AS (class, support, predicted, hits)"""
    per_class_df = (
        _count_confusion_cells(df, label, prediction, group_cols)
        .selectExpr(*group_cols, counts_expr)
        .groupBy(*group_cols, "class")
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "hits")])
        .withColumns(_class_metrics("hits", "predicted", "support"))
    )
    # Every entry is a weighted mean over classes; accuracy is the recall weighted by support.
    entries_expr = """stack(4, string(class), 1L, precision, f1,
                          'macro', 1L, precision, f1,
                          'weighted', support, precision, f1,
                          'accuracy', support, recall, recall) AS (entry, weight, precision, f1)"""
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in ("precision", "recall", "f1")
    ]
    grouped = per_class_df.selectExpr(
        *group_cols, "support", "recall", entries_expr
    ).groupBy(*group_cols, "entry")
    return grouped.agg(*means, F.sum("support").alias("support"))


def binary_summary(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts and accuracy for 0/1 predictions, plus precision, recall and F1 for class 1."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        *[
            F.count_if((F.col(label) == t) & (F.col(prediction) == p)).alias(name)
            for name, (t, p) in cells.items()
        ],
    )
    accuracy_col = divide_or_zero(F.expr("tp + tn"), "test_rows")
    return counts_df.withColumns(
        {
            "accuracy": accuracy_col,
            **_class_metrics("tp", F.expr("tp + fp"), "positives"),
        }
    )


def add_class_names(scored_df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Add the ``class_name`` of each ``prediction`` and an ``is_correct`` flag."""
    return scored_df.withColumns(
        {
            "class_name": lookup_class_name("prediction", class_names),
            "is_correct": F.expr("prediction = label"),
        }
    )


def prediction_audit(
    scored_df: DataFrame, id_column: str, class_names: Sequence[str]
) -> DataFrame:
    """Add class names and a ``row_no`` ordered by id, so that a gallery can paginate the predictions."""
    return number_rows(add_class_names(scored_df, class_names), ascending(id_column))
