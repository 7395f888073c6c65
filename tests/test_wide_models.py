"""Tests comparing wide linear models against a direct solve of the full design matrix and the dense fit."""

import hashlib
import math

import numpy as np
import pytest

from tallyhouse.models import linear, wide
from tallyhouse.models.linear import Design, Standardise
from tallyhouse.plans import regression
from tallyhouse.runtime import create_small_df
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    read_table_rows,
    make_input_df,
)


def narrow_rows(spark):
    return spark.range(60, numPartitions=2).selectExpr(
        "sin(id) AS x",
        "get(array('a', '', null), int(id % 3)) AS kind",
        "id % 2 AS side",
        "cos(id) + id % 3 AS y",
    )


def get_weights_by_feature(model):
    weights = collect_sorted_rows(model.weights, "column_name", "value", "weight")
    return {
        name.strip("()") if value is None else f"{name}_{value}": weight
        for name, value, weight in weights
    }


@pytest.mark.parametrize(
    ("regressor", "limits", "categorical"),
    [
        (linear.ols(), {}, ["kind", "side"]),
        (linear.ridge(3.0, bias=False), {"DENSE_FEATURES": 2}, ["kind", "side"]),
        (linear.bayesian(2.0), {"MAX_BROADCAST_FEATURES": 0}, ["kind"]),
    ],
    ids=["least squares", "ridge", "bayesian by joins"],
)
def test_wide_fit_matches_dense_fit_with_few_features(
    spark, monkeypatch, regressor, limits, categorical
):
    for name, value in limits.items():
        monkeypatch.setattr(wide, name, value)
    df = narrow_rows(spark)
    dense_model = linear.fit_linear(
        df, Design.fit(df, ["x"], categorical, "y"), regressor, Standardise.NOTHING
    )
    wide_model = wide.fit_wide(df, ["x"], categorical, "y", regressor)
    assert get_weights_by_feature(wide_model) == pytest.approx(
        dict(dense_model.terms), abs=1e-6
    )
    predictions = collect_sorted_rows(
        wide_model.transform(df).select("estimate", dense_model.prediction())
    )
    assert all(math.isclose(*pair, abs_tol=1e-6) for pair in predictions)


def test_high_cardinality_fit_satisfies_normal_equations(spark):
    rng = np.random.default_rng(0)
    owner = np.append(np.arange(50_000), rng.integers(50_000, size=50_000))
    y = rng.normal(3, size=100_000)
    owner[-33_000:] = 0
    columns = {
        "owner": owner,
        "team": owner // 20,
        "topic": rng.integers(3_000, size=100_000),
    }
    rows = zip(*[values.tolist() for values in (*columns.values(), y)])
    train_df = create_small_df(spark, rows, "owner int, team int, topic int, y double")
    weights = get_weights_by_feature(
        wide.fit_wide(train_df, [], list(columns), "y", linear.bayesian(2.0))
    )
    level_weights = {
        name: np.array([weights[f"{name}_{level}"] for level in np.unique(values)])
        for name, values in columns.items()
    }
    residuals = (
        y
        - weights["bias"]
        - sum(level_weights[name][values] for name, values in columns.items())
    )
    assert len(
        weights
    ) == 1 + 50_000 + 2_500 + 3_000 and residuals.sum() == pytest.approx(
        2 * weights["bias"], abs=1e-5
    )
    for name, values in columns.items():
        assert (
            np.abs(np.bincount(values, residuals) - 2 * level_weights[name]).max()
            < 1e-5
        )


def test_review_score_predictions_match_direct_solve(spark, rough_dir, tmp_path):
    first_row_by_goal = {
        row["goal_id"]: row
        for row in sorted(
            read_table_rows(rough_dir, "goals"), key=lambda row: -row["row_id"]
        )
    }
    y = np.array([row["review_score"] for row in first_row_by_goal.values()], float)
    train_mask = np.isfinite(y)
    row_levels = [
        {(name, row[name]) for name in regression.REVIEW_CATEGORICAL_COLUMNS}
        for row in first_row_by_goal.values()
    ]
    vocabulary = {
        level
        for levels, is_train in zip(row_levels, train_mask)
        if is_train
        for level in levels
        if level[1] is not None
    }
    feature_index = {level: i for i, level in enumerate(vocabulary, start=1)}
    x = np.zeros((len(first_row_by_goal), len(feature_index) + 1))
    for row, levels in zip(x, row_levels):
        row[[0, *(feature_index[level] for level in levels & vocabulary)]] = 1
    predictions = x @ np.linalg.solve(
        x[train_mask].T @ x[train_mask] + 2 * np.eye(x.shape[1]),
        x[train_mask].T @ y[train_mask],
    )
    expected = zip(
        first_row_by_goal,
        train_mask.tolist(),
        (x.sum(axis=1) - 1).astype(int).tolist(),
        predictions.tolist(),
    )
    assert_rows(
        regression.review_score_wide_model(spark, rough_dir, output=str(tmp_path)),
        expected,
        tolerance=1e-6,
    )
    assert spark.read.parquet(f"{tmp_path}/review_score_weights").count() == x.shape[1]


def test_predictions_are_zero_without_training_rows(spark, tmp_path):
    goals = make_input_df(
        spark,
        "goals",
        [{"row_id": 1, "goal_id": 7, "org": "acme", "review_score": math.nan}],
    )
    assert_rows(
        regression.estimate_review_scores(goals, str(tmp_path)), [(7, False, 0, 0.0)]
    )


def cross_validate_reference(
    rows, numeric_cols, categorical_cols, label_col, alphas, folds
):
    """Cross-validate in NumPy, building a separate vocabulary and solving directly for each fold."""
    y = np.array([row[label_col] for row in rows])
    rmse = np.empty((len(alphas), folds))
    for fold in range(folds):
        train_mask = np.array([row["fold"] != fold for row in rows])
        vocabulary = {
            (name, row[name])
            for row in rows
            if row["fold"] != fold
            for name in categorical_cols
        }
        one_hot_columns = [
            [row[name] == value for row in rows]
            for name, value in vocabulary
            if value is not None
        ]
        x = np.array(
            [
                [1] * len(rows),
                *[[row[name] for row in rows] for name in numeric_cols],
                *one_hot_columns,
            ],
            float,
        ).T
        for i, alpha in enumerate(alphas):
            weights = x[train_mask].T @ np.linalg.solve(
                x[train_mask] @ x[train_mask].T + alpha * np.eye(train_mask.sum()),
                y[train_mask],
            )
            rmse[i, fold] = np.sqrt(np.mean(np.square(x @ weights - y)[~train_mask]))
    best_index = rmse.mean(axis=1).argmin()
    return [
        (alpha, rmse[i].tolist(), float(rmse[i].mean()), bool(i == best_index))
        for i, alpha in enumerate(alphas)
    ]


def rows_with_folds(spark):
    """Build a DataFrame with three folds, some rows in no fold, and category levels unique to one fold."""
    fold_expr = "if(y > 2.9, null, int(pmod(hash(x), 4)) - 1) AS fold"
    return narrow_rows(spark).selectExpr(
        "*", fold_expr, "if(x > 0.9, string(x), 'common') AS rare"
    )


@pytest.mark.parametrize(
    "room", [wide.MAX_BROADCAST_FEATURES, 70], ids=["all at once", "in turns"]
)
def test_cross_validation_shares_data_passes_across_folds_and_alphas(
    spark, monkeypatch, room
):
    shapes, original_products = [], wide._products
    monkeypatch.setattr(wide, "MAX_BROADCAST_FEATURES", room)
    monkeypatch.setattr(wide, "DENSE_FEATURES", 6)
    monkeypatch.setattr(
        wide,
        "_products",
        lambda *args: shapes.append(args[-1].shape) or original_products(*args),
    )
    df = rows_with_folds(spark)
    cv_args = (["x"], ["kind", "rare"], "y", [2.0, 0.1], 3)
    expected = cross_validate_reference(df.collect(), *cv_args)
    assert_rows(
        wide.cross_validate_wide(df, *cv_args, tolerance=1e-7), expected, tolerance=1e-6
    )
    num_systems, num_features = max(shapes)
    assert (
        num_systems == min(6, room // num_features)
        and len(shapes) <= math.ceil(6 / num_systems) * num_features
    )


def test_cross_validation_handles_empty_fold_join_fallback_and_zero_alpha(
    spark, monkeypatch
):
    df = rows_with_folds(spark)
    cv_args = (["x"], [], "y", [2.0], 2)
    assert wide.cross_validate_wide(df.filter("fold = 0"), *cv_args).collect() == []
    monkeypatch.setattr(wide, "MAX_BROADCAST_FEATURES", 0)
    assert_rows(
        wide.cross_validate_wide(df, *cv_args),
        cross_validate_reference(df.collect(), *cv_args),
        tolerance=1e-4,
    )
    with pytest.raises(ValueError, match="above 0"):
        wide.cross_validate_wide(df, ["x"], [], "y", [0.0], 2)


def test_review_score_alpha_search_matches_direct_solve_per_fold(spark, rough_dir):
    first_row_by_goal = {
        row["goal_id"]: row
        for row in sorted(
            read_table_rows(rough_dir, "goals"), key=lambda row: -row["row_id"]
        )
    }
    labelled_rows = [
        row
        for row in first_row_by_goal.values()
        if row["review_score"] is not None and math.isfinite(row["review_score"])
    ]
    labelled_rows.sort(
        key=lambda row: hashlib.md5(f"1:{row['goal_id']}".encode()).hexdigest()
    )
    rows = [row | {"fold": i % 5} for i, row in enumerate(labelled_rows)]
    expected = cross_validate_reference(
        rows,
        [],
        regression.REVIEW_CATEGORICAL_COLUMNS,
        "review_score",
        regression.REVIEW_ALPHAS,
        5,
    )
    assert_rows(
        regression.review_score_alpha_search(spark, rough_dir), expected, tolerance=1e-4
    )
