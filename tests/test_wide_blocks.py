"""Tests comparing the solver that keeps its vectors distributed against a direct solve."""

from tallyhouse.models import wide
from tests.support import assert_rows
from tests.test_wide_models import cross_validate_reference, rows_with_folds


def test_cross_validation_does_not_collect_weights_above_limit(spark, monkeypatch):
    limits = {
        "MAX_COLLECTED_WEIGHTS": 30,
        "DENSE_FEATURES": 3,
        "BLOCK_WEIGHTS": 30,
        "BLOCK_ROWS": 15,
    }
    for name, value in (limits | {"_products": None}).items():
        monkeypatch.setattr(wide, name, value)
    df = rows_with_folds(spark)
    cv_args = (["x"], ["kind", "rare"], "y", [2.0, 20.0], 3)
    expected = cross_validate_reference(df.collect(), *cv_args)
    assert_rows(
        wide.cross_validate_wide(df, *cv_args, tolerance=1e-7), expected, tolerance=1e-6
    )
