"""Tests for full-batch perceptron training with shared data passes, checked against MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from tallyhouse.models import full_batch, perceptron, tuning
from tallyhouse.models.classifiers import fit_classifier
from tallyhouse.models.estimators import EstimatorModel, score_models
from tallyhouse.models.features import Scaler
from tallyhouse.models.perceptron import Perceptron
from tests.support import assert_rows, collect_sorted_rows
from tests.test_perceptron import SHORT_TRAINING_PERCEPTRON, make_two_fold_examples


def weigh_rows_equally(monkeypatch):
    """Force ``blockSize=1``, since MLlib averages per-block means and so overweights rows in a short final block."""

    def make_unit_block_classifier(**params):
        return MultilayerPerceptronClassifier(blockSize=1, **params)

    monkeypatch.setattr(
        perceptron, "MultilayerPerceptronClassifier", make_unit_block_classifier
    )


def test_folds_and_candidates_share_training_data_and_match_mllib_scores(
    spark, monkeypatch
):
    weigh_rows_equally(monkeypatch)
    features_expr = (
        "array(smallint(pmod(hash(id), 256)), smallint(id % 256)) AS features"
    )
    df = spark.range(0, 400, 1, 2).selectExpr(
        "id", features_expr, "int(id % 256 > 99) AS label", "int(id % 2) AS fold"
    )
    linear = Perceptron((2, 2), max_epochs=3, input_divisor=255)
    estimators = {"linear": linear, "dense": replace(linear, layers=(2, 3, 2))}
    expected = collect_sorted_rows(tuning.cross_validate(df, estimators, 2))
    pass_calls = []
    original_one_pass = full_batch._one_pass
    monkeypatch.setattr(perceptron, "MLLIB_ROWS", 399)
    monkeypatch.setattr(
        full_batch,
        "_one_pass",
        lambda *args: pass_calls.append(args) or original_one_pass(*args),
    )
    assert_rows(tuning.cross_validate(df, estimators, 2), expected, tolerance=1e-4)
    assert (
        len({id(rows) for rows, _, _ in pass_calls}) == 1 and len(pass_calls[0][2]) == 4
    )


def test_single_fit_on_large_input_matches_mllib_weights(spark, monkeypatch):
    weigh_rows_equally(monkeypatch)
    df = make_two_fold_examples(spark, 500)
    network = replace(SHORT_TRAINING_PERCEPTRON, layers=(2, 4, 3, 2))
    expected = fit_classifier(df, network).model.weights.toArray()
    monkeypatch.setattr(perceptron, "MLLIB_ROWS", 499)
    monkeypatch.setattr(perceptron, "_train", None)
    monkeypatch.setattr(full_batch, "BLOCK_ROWS", 200)
    assert np.allclose(
        fit_classifier(df, network).model.weights.toArray(), expected, atol=1e-3
    )


def test_batch_scoring_of_large_folds_matches_mllib_row_scoring(spark, monkeypatch):
    monkeypatch.setattr(perceptron, "MLLIB_ROWS", 0)
    df = make_two_fold_examples(spark, 5_000)
    network = replace(SHORT_TRAINING_PERCEPTRON, layers=(2, 4, 3, 2), max_epochs=2)
    estimators = {
        "scaled": network,
        "divided": replace(network, layers=(2, 2), input_divisor=1e6),
    }
    expected = [
        (name, fold, *score)
        for fold, models in perceptron.fit_large_folds(
            df, list(estimators.values()), 2
        ).items()
        for name, score in zip(
            estimators, score_models(models, df.filter(f"fold = {fold}"))
        )
    ]
    monkeypatch.setattr(EstimatorModel, "transform", None)
    assert_rows(tuning.cross_validate(df, estimators, 2), expected, tolerance=1e-9)


def test_optimiser_does_not_reevaluate_weights_after_checkpoint():
    optimiser = perceptron._optimiser(
        np.ones(20), 100, replace(SHORT_TRAINING_PERCEPTRON, max_epochs=9)
    )
    curvature = np.arange(1.0, 21)
    requested_weights = [next(optimiser)]
    with pytest.raises(StopIteration) as exc_info:
        while True:
            requested_weights.append(
                optimiser.send(
                    (
                        curvature @ requested_weights[-1] ** 2 / 2,
                        curvature * requested_weights[-1],
                    )
                )
            )
    assert list(exc_info.value.value) == [3, 6, 9] and len(
        {w.tobytes() for w in requested_weights}
    ) == len(requested_weights)


def test_gradients_match_finite_differences_with_shared_buffer_pool():
    rng = np.random.default_rng(1)
    buffer_pool = full_batch._BufferPool()
    for layers in [(3, 9, 7, 4), (8, 2), (7, 15, 2)]:
        features, labels = rng.normal(size=(50, layers[0])), rng.integers(
            layers[-1], size=50
        )
        weights = rng.normal(
            size=sum((inputs + 1) * units for inputs, units in zip(layers, layers[1:]))
        )

        def loss(w):
            return -np.log(
                full_batch.probabilities(layers, w, features)[np.arange(50), labels]
            ).sum()

        accumulator = full_batch._GradientAccumulator(layers, weights)
        for batch in (slice(0, 13), slice(13, 49), slice(49, 50)):
            x = full_batch._scale_features(
                features[batch].T, Scaler.dividing_by(1), buffer_pool
            )
            accumulator.add(
                x, np.eye(layers[-1], dtype=np.float32)[:, labels[batch]], buffer_pool
            )
        row_count, total_loss, gradient = accumulator.totals()
        expected = [
            (loss(weights + delta) - loss(weights - delta)) / 2e-6
            for delta in 1e-6 * np.eye(len(weights))
        ]
        assert (row_count, total_loss) == pytest.approx(
            (50, loss(weights))
        ) and np.allclose(gradient, expected, atol=1e-4)
