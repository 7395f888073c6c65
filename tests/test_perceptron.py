"""Tests for the parallelism and reproducibility of perceptron training and cross-validation."""

import threading
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tallyhouse.models import perceptron, tuning
from tallyhouse.models.classifiers import fit_classifier, fit_with_history
from tallyhouse.models.perceptron import Perceptron
from tallyhouse.models.storage import load_model, save_model
from tests.support import assert_rows, collect_sorted_rows, settings

SHORT_TRAINING_PERCEPTRON = Perceptron((2, 4, 2), max_epochs=6, epochs_per_leg=3)


def make_two_fold_examples(spark, num_rows):
    """Build a two-fold dataset with very different feature scales."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id",
        "array(1e6 + sin(id), cos(id * 1.7) / 1e3) AS features",
        "int(sin(id) > cos(id * 1.7)) AS label",
        "int(id % 2) AS fold",
    )


def get_max_stage_task_counts(spark, action):
    """Run the action and return the task count of the largest stage in each of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages_per_job = [
        map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    return [
        max((stage.numTasks for stage in stages if stage), default=0)
        for stages in stages_per_job
    ]


def test_row_count_scales_tasks_but_not_jobs(spark, monkeypatch):
    monkeypatch.setattr(perceptron, "VALUES_PER_TASK", 400)
    small_task_counts, large_task_counts = (
        get_max_stage_task_counts(
            spark,
            lambda: fit_classifier(
                make_two_fold_examples(spark, num_rows), SHORT_TRAINING_PERCEPTRON
            ),
        )
        for num_rows in (1_000, 4_000)
    )
    assert (
        small_task_counts.count(5)
        > SHORT_TRAINING_PERCEPTRON.max_epochs
        < large_task_counts.count(20)
        and max(large_task_counts) == 20
    )
    assert len(large_task_counts) <= len(small_task_counts) + 2


def test_model_is_independent_of_parallelism_and_validation_data_and_round_trips(
    spark, monkeypatch, tmp_path
):
    fits = []
    for cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            fits.append(
                fit_with_history(
                    make_two_fold_examples(spark, 600).repartition(cores),
                    make_two_fold_examples(spark, cores),
                    SHORT_TRAINING_PERCEPTRON,
                )
            )
    assert np.allclose(
        *[fit.model.model.weights.toArray() for fit in fits], rtol=1e-6, atol=1e-6
    )
    first, second = fits[1].history
    assert (first.epoch, second.epoch, second.train.rows, second.held_out.rows) == (
        3,
        6,
        600,
        16,
    )
    assert second.train.loss < first.train.loss and second.train.accuracy > 0.9
    save_model(spark, fits[1].model, f"{tmp_path}/model")
    examples_df = make_two_fold_examples(spark, 20)
    assert_rows(
        load_model(spark, f"{tmp_path}/model").transform(examples_df),
        collect_sorted_rows(fits[1].model.transform(examples_df)),
    )


def test_early_stopped_fit_is_reused_for_higher_max_epochs(spark):
    early_stopping_config = replace(
        SHORT_TRAINING_PERCEPTRON, epochs_per_leg=10, tolerance=10.0
    )
    fits = perceptron.fit_perceptrons(
        make_two_fold_examples(spark, 200),
        [replace(early_stopping_config, max_epochs=n) for n in (900, 2, 500)],
    )
    assert [max(models_by_epoch) for models_by_epoch in fits] == [10, 2, 10] and fits[
        0
    ] is fits[2]


def test_empty_training_set_gives_uniform_probabilities_and_oversized_network_raises(
    spark,
):
    model = fit_classifier(make_two_fold_examples(spark, 0), SHORT_TRAINING_PERCEPTRON)
    assert_rows(
        model.transform(make_two_fold_examples(spark, 1)).select("probabilities"),
        [([0.5, 0.5],)],
        tolerance=1e-3,
    )
    with pytest.raises(ValueError, match="at most"):
        Perceptron((5_000, 5_000, 2))


def test_candidates_and_folds_train_concurrently_on_multiple_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(perceptron, "VALUES_PER_TASK", 8_000)
    start_barrier = threading.Barrier(4, timeout=120)
    partition_counts = []
    original_train = perceptron._train

    def train_after_barrier(vectors_df, *args):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        start_barrier.wait()
        return original_train(vectors_df, *args)

    monkeypatch.setattr(perceptron, "_train", train_after_barrier)
    candidates = {
        "linear": Perceptron((2, 2), max_epochs=6),
        "hidden": Perceptron((2, 4, 2), max_epochs=6),
    }
    scores_df = tuning.cross_validate(
        make_two_fold_examples(spark, 40_000), candidates, folds=2, parallelism=2
    )
    assert partition_counts == [5] * 4
    expected = [(name, fold, 20_000, True) for name in candidates for fold in range(2)]
    assert_rows(
        scores_df.select("model", "fold", "held_out_rows", F.col("accuracy") > 0.9),
        expected,
    )


def test_fold_scores_match_mllib_cross_validator(spark):
    examples_df = make_two_fold_examples(spark, 200)
    estimator = NaiveBayes(modelType="gaussian")
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[{}],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
    ).fit(examples_df.withColumn("features", array_to_vector("features")))
    summary_df = tuning.fold_summary(
        tuning.cross_validate(examples_df, {"bayes": estimator}, folds=2)
    )
    assert_rows(
        summary_df.select("mean_accuracy", "std_accuracy"),
        [(cv_model.avgMetrics[0], cv_model.stdMetrics[0])],
    )
