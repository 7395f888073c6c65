"""Tests for the classification jobs: holdout accuracy and consistency of the reported metrics."""

import hashlib
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from tallyhouse.models import classifiers, tuning
from tallyhouse.models.estimators import EstimatorModel
from tallyhouse.models.storage import load_model, save_model
from tallyhouse.plans import classification, ingest_sql
from tallyhouse.runtime import create_small_df
from tallyhouse.sources.tables import SAMPLE_FEATURES
from tests.support import (
    assert_rows,
    collect_records,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def holdout(rough_dir):
    """Return the training set size and the test set's (id, label) pairs."""
    valid_samples = [
        (row["sample_id"], row["label"])
        for row in read_table_rows(rough_dir, "binary_samples")
        if row["label"] in (0, 1)
        and all(row[x] is not None and math.isfinite(row[x]) for x in SAMPLE_FEATURES)
    ]
    valid_samples.sort(
        key=lambda sample: hashlib.md5(f"2021:{sample[0]}".encode()).hexdigest()
    )
    train_size = len(valid_samples) - math.ceil(len(valid_samples) / 5)
    return train_size, sorted(valid_samples[train_size:])


@pytest.fixture(scope="module")
def image_splits(rough_dir):
    """Return the sorted ids of the valid images in each split."""
    query = f"SELECT split, list(image_id ORDER BY image_id) AS ids FROM ({ingest_sql.IMAGE_TENSORS}) GROUP BY ALL"
    return {row["split"]: row["ids"] for row in run_sql(query, rough_dir).to_pylist()}


@pytest.mark.parametrize(
    ("query", "floor"),
    [
        (classification.dense_network_fit, 0.85),
        (classification.decision_tree_fit, 0.75),
        (classification.random_forest_fit, 0.85),
    ],
)
def test_binary_classifiers_reach_minimum_accuracy(
    spark, rough_dir, holdout, query, floor
):
    scored = collect_sorted_rows(query(spark, rough_dir))
    assert [row[:2] for row in scored] == holdout[1]
    assert all(
        0 <= score <= 1 and prediction == (score > 0.5)
        for _, _, score, prediction in scored
    )
    assert np.mean([label == prediction for _, label, _, prediction in scored]) >= floor


def test_classifier_comparison_is_consistent_with_output_tables(
    spark, rough_dir, holdout, tmp_path
):
    train_size, test_samples = holdout
    summary = {
        row["model"]: row
        for row in collect_records(
            classification.binary_classifier_comparison(
                spark, rough_dir, output=str(tmp_path)
            )
        )
    }
    assert set(summary) == {"network", "tree", "forest"}
    output_dir = f"{tmp_path}/classifiers"
    scores = collect_records(
        spark.read.parquet(f"{output_dir}/scores").filter("split = 'test'")
    )
    for name, row in summary.items():
        assert (
            row["test_rows"]
            == row["tp"] + row["fp"] + row["fn"] + row["tn"]
            == len(test_samples)
        )
        assert (
            row["positives"]
            == row["tp"] + row["fn"]
            == sum(label for _, label in test_samples)
        )
        assert min(row["accuracy"], row["roc_auc"]) >= (
            0.75 if name == "tree" else 0.85
        )
        positives, negatives = (
            [r["score"] for r in scores if (r["model"], r["label"]) == (name, k)]
            for k in (1, 0)
        )
        assert row["roc_auc"] == pytest.approx(
            (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        )
    confusion_df = spark.read.parquet(f"{output_dir}/confusion").filter(
        "model = 'network'"
    )
    assert_rows(
        confusion_df.groupBy("split").sum("row_count"),
        [("train", train_size), ("test", len(test_samples))],
    )
    assert spark.read.parquet(f"{output_dir}/class_report").count() == 15
    assert spark.read.csv(f"{output_dir}/network_history", header=True).count() >= 4


def test_learning_curves(spark, rough_dir, holdout):
    points = collect_sorted_rows(
        classification.network_learning_curves(spark, rough_dir)
    )
    sizes = {"train": holdout[0], "validation": len(holdout[1])}
    assert [point[:3] for point in points] == [
        (n, *split) for n in range(1, 11) for split in sizes.items()
    ]
    epochs = [point[3] for point in points[::2]]
    assert epochs == sorted(set(epochs))
    assert points[-2][4] < points[0][4] and points[-1][5] >= 0.85


def test_staged_search_reuses_best_params_from_first_stage(
    spark, rough_dir, holdout, tmp_path
):
    results = sorted(
        collect_records(
            classification.network_staged_search(spark, rough_dir, output=str(tmp_path))
        ),
        key=lambda row: (row["stage"], row["candidate"]),
    )
    first_stage = results[:15]
    second_stage = results[15:]
    best_rows = [
        max(stage, key=lambda row: row["mean_accuracy"])
        for stage in (first_stage, second_stage)
    ]
    assert [row for row in results if row["is_best"]] == best_rows and best_rows[1][
        "mean_accuracy"
    ] >= 0.85
    assert [(row["batch_size"], row["max_epochs"]) for row in first_stage[:4]] == [
        (20, 500),
        (20, 1000),
        (20, 1500),
        (40, 500),
    ]
    assert [(row["neurons"], row["learning_rate"]) for row in second_stage[:3]] == [
        (20, 0.001),
        (20, 0.01),
        (30, 0.001),
    ]
    assert len(second_stage) == 16 and all(
        row[param] == best_rows[0][param]
        for row in second_stage
        for param in ("batch_size", "max_epochs")
    )
    saved_layers = load_model(spark, f"{tmp_path}/best_model").network.layers
    assert [layer.units for layer in saved_layers] == [
        30,
        *[best_rows[1]["neurons"]] * best_rows[1]["hidden_layers"],
        2,
    ]
    for row in results:
        assert row["train_rows"] == holdout[0] and len(row["fold_accuracy"]) == 5
        assert (row["mean_accuracy"], row["std_accuracy"]) == pytest.approx(
            (np.mean(row["fold_accuracy"]), np.std(row["fold_accuracy"]))
        )


def test_perceptron_grid_search_saves_best_architecture(
    spark, rough_dir, holdout, tmp_path
):
    grid = {"hidden_layers": (1, 2), "neurons": (20,)}
    results = collect_records(
        classification.perceptron_grid_search(
            spark, rough_dir, grid=grid, output=str(tmp_path)
        )
    )
    (best_row,) = [row for row in results if row["is_best"]]
    assert (
        best_row["mean_accuracy"] == max(row["mean_accuracy"] for row in results)
        and len(results) == 2
    )
    assert all(
        row["train_rows"] == holdout[0] and row["mean_accuracy"] >= 0.85
        for row in results
    )
    saved_model = load_model(spark, f"{tmp_path}/best_model").model
    assert saved_model.getLayers() == [30, 30, *[20] * best_row["hidden_layers"], 2]


def test_grid_search_supports_mllib_estimators(spark):
    df = spark.range(300).selectExpr(
        "id",
        "array(double(id % 3)) AS features",
        "int(id % 3 = 1) AS label",
        "int(id % 2) AS fold",
    )
    search = tuning.grid_search(
        df, classifiers.decision_tree, {"maxDepth": (1, 2, 3)}, folds=2
    )
    assert search.best == {"maxDepth": 2}
    assert search.model.transform(df).filter("prediction != label").count() == 0
    fitted = classifiers.fit_classifier(
        df, MultilayerPerceptronClassifier(layers=[1, 4, 2], maxIter=30, seed=1)
    )
    mllib_df = fitted.model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    expected = collect_sorted_rows(
        mllib_df.select(
            "id", vector_to_array("probability"), mllib_df["prediction"].cast("int")
        )
    )
    assert_rows(
        fitted.transform(df).select("id", "probabilities", "prediction"), expected
    )


def make_noise_df(spark, num_rows):
    """Build examples with pseudo-random labels, so that unpruned trees grow with the row count."""
    return spark.range(num_rows).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS features", "pmod(hash(id), 2) AS label"
    )


def test_forest_over_node_limit_is_fitted_unpruned_in_groups(
    spark, monkeypatch, tmp_path
):
    forest = classifiers.random_forest()
    assert [
        classifiers._trees_per_group(forest, n)
        for n in (200_000, 6_000_000, 500_000_000)
    ] == [None, 3, 1]
    monkeypatch.setattr(classifiers, "MAX_TREE_NODES", 9)
    monkeypatch.setattr(classifiers, "NODES_PER_GROUP", 8)
    forest, df = classifiers.random_forest(numTrees=3), make_noise_df(spark, 40)
    save_model(spark, classifiers.fit_classifier(df, forest), f"{tmp_path}/forest")
    fitted = load_model(spark, f"{tmp_path}/forest")
    groups = list(fitted.groups())
    group_params = [
        (group.getNumTrees, group.getMinInstancesPerNode(), group.getMaxDepth())
        for group in groups
    ]
    assert group_params == [(2, 1, 30), (1, 1, 30)]
    two_tree_probs, one_tree_probs = (
        np.array(
            [row[3] for row in collect_sorted_rows(EstimatorModel(group).transform(df))]
        )
        for group in groups
    )
    expected = [
        (row_id, probs.tolist())
        for row_id, probs in enumerate((2 * two_tree_probs + one_tree_probs) / 3)
    ]
    assert_rows(fitted.transform(df).select("id", "probabilities"), expected)
    assert forest.getNumTrees() == 3 and not np.array_equal(
        two_tree_probs, one_tree_probs
    )
    with pytest.raises(ValueError, match="max_train_rows"):
        classifiers.fit_classifier(make_noise_df(spark, 600), forest)


def test_max_train_rows_limits_tree_size_and_model_round_trips(spark, tmp_path):
    fitted = classifiers.fit_classifier(
        make_noise_df(spark, 600), classifiers.decision_tree(), max_train_rows=8
    )
    assert 1 < fitted.model.numNodes < 2 * 8
    save_model(spark, fitted, f"{tmp_path}/tree")
    loaded = load_model(spark, f"{tmp_path}/tree")
    assert_rows(
        loaded.transform(make_noise_df(spark, 50)),
        collect_sorted_rows(fitted.transform(make_noise_df(spark, 50))),
    )


def test_fold_summary_is_unweighted(spark):
    scores_df = create_small_df(
        spark,
        [("m", 1, 99, 0.0, 1.0), ("m", 0, 1, 0.0, 0.5)],
        tuning.FOLD_SCORES_SCHEMA,
    )
    assert_rows(tuning.fold_summary(scores_df), [("m", [0.5, 1.0], 0.75, 0.25)])


def assert_good_image_predictions(predictions, test_ids):
    assert sorted(row["image_id"] for row in predictions) == test_ids
    for row in predictions:
        assert len(row["probabilities"]) == 10 and sum(
            row["probabilities"]
        ) == pytest.approx(1)
        assert row["prediction"] == np.argmax(row["probabilities"])
    assert np.mean([row["prediction"] == row["label"] for row in predictions]) >= 0.7
