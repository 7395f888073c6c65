"""Tests for layer computations, distributed training and inference."""

from dataclasses import replace

import numpy as np
import pytest

from tallyhouse.models import inference
from tallyhouse.models.layers import BatchNorm, Conv, Dense, Dropout, MaxPool
from tallyhouse.models.network import Network
from tallyhouse.models.storage import load_model, save_model
from tallyhouse.runtime import create_small_df
from tests.support import assert_rows, settings

LAYER_STACKS = {
    "dense": (Dense(5), Dropout(0.3)),
    "unpadded": (Conv(3, 2), Conv(2, 3, stride=2), MaxPool()),
    "padded": (
        Conv(2, 3),
        Conv(3, 4, stride=3, padded=True),
        BatchNorm(),
        MaxPool(3, 1, padded=True),
    ),
}


@pytest.mark.parametrize("layers", LAYER_STACKS.values(), ids=LAYER_STACKS)
def test_gradients_match_finite_differences(layers):
    network = Network((9, 8, 2), (*layers, Dense(3, relu=False)))
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6, 144))
    labels = rng.integers(3, size=6)
    weights = network.initial_weights(1) + rng.normal(size=network.size) / 10

    def compute_loss(params, gradient):
        dropout_rng = np.random.default_rng(2)
        true_class_probs = network.backpropagate(
            x,
            labels,
            network.unpack(params.copy()),
            network.unpack(gradient),
            dropout_rng,
        )
        return -np.log(true_class_probs).mean()

    gradient, unused_gradient = np.zeros((2, network.size))
    compute_loss(weights, gradient)
    numerical_gradient = [
        (
            compute_loss(weights + step, unused_gradient)
            - compute_loss(weights - step, unused_gradient)
        )
        / 2e-6
        for step in np.eye(network.size) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def make_quadrants_df(spark, num_rows):
    """Build a two-fold dataset that is not linearly separable and has very different feature scales."""
    return spark.range(num_rows).selectExpr(
        "id",
        "array(1e6 + sin(id), cos(id * 1.7) / 1e3) AS features",
        "int(sin(id) * cos(id * 1.7) > 0) AS label",
        "int(id % 5 = 0) AS fold",
    )


def test_classify_with_model_accepts_any_callable(spark):
    def build_model():
        return lambda grids: grids.sum(axis=2)

    grids_df = create_small_df(
        spark,
        [(i, [i, 1, 2, 3, 4, 90]) for i in range(150)],
        "id int, cells array<int>",
    )
    scored_df = inference.classify_with_model(
        grids_df.coalesce(1), build_model, "cells", (2, 3)
    ).drop("cells")
    assert_rows(scored_df, [(i, [i + 3.0, 97.0], int(i < 94)) for i in range(150)])


def compute_expected_pooled_maps(pixels):
    """Compute the default supplied network's max-pooled feature maps element by element."""

    def compute_activation(f, top, left):
        kernel_weights = (
            (r, c, (((f + 1) * (r + 2 * c) + f * r * c) % 11 - 5) / 25)
            for r in range(5)
            for c in range(5)
        )
        return max(
            sum(
                weight * pixels[(top + r) * 28 + left + c] / 255
                for r, c, weight in kernel_weights
            ),
            0.0,
        )

    pool_origins = [(2 * row, 2 * column) for row in range(12) for column in range(12)]
    return [
        [
            max(compute_activation(f, r + i, c + j) for i in (0, 1) for j in (0, 1))
            for r, c in pool_origins
        ]
        for f in range(8)
    ]
