"""Tests comparing training resumed from checkpoints with uninterrupted training."""

from dataclasses import replace

import numpy as np
import pytest

from tallyhouse.models import resumable
from tallyhouse.models.perceptron import fit_perceptrons
from tallyhouse.models.resumable import fit_with_checkpoints
from tallyhouse.plans import classification
from tests.support import read_files_recursively, collect_sorted_rows
from tests.test_perceptron import SHORT_TRAINING_PERCEPTRON, make_two_fold_examples


def get_journal_epochs(fit):
    return [entry.epochs for entry in fit.journal()]


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path, monkeypatch):
    examples_df = make_two_fold_examples(spark, 300)
    save_calls = []
    original_save = resumable.save_model

    def fail_after_second_save(*args):
        original_save(*args)
        save_calls.append(args)
        if len(save_calls) == 2:
            raise OSError("made-up outage for the test")

    monkeypatch.setattr(resumable, "save_model", fail_after_second_save)
    with pytest.raises(OSError, match="outage"):
        fit_with_checkpoints(examples_df, SHORT_TRAINING_PERCEPTRON, str(tmp_path))
    extended_config = replace(SHORT_TRAINING_PERCEPTRON, max_epochs=8)
    fit = fit_with_checkpoints(
        examples_df.repartition(3), extended_config, str(tmp_path)
    )
    assert get_journal_epochs(fit) == [3, 6, 8] and len(save_calls) == 4
    (uninterrupted_fit,) = fit_perceptrons(examples_df, [extended_config])
    assert np.allclose(
        *[
            classifier.model.weights.toArray()
            for classifier in (fit.model(), uninterrupted_fit[8])
        ],
        rtol=1e-6,
        atol=1e-6
    )

    files_before = read_files_recursively(tmp_path)
    assert (
        get_journal_epochs(
            fit_with_checkpoints(examples_df, SHORT_TRAINING_PERCEPTRON, str(tmp_path))
        )
        == [3, 6]
        and read_files_recursively(tmp_path) == files_before
    )


def test_changed_data_or_config_starts_new_run_and_empty_input_raises(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(resumable, "legs_after", lambda *_: [])
    examples_df = make_two_fold_examples(spark, 20)
    config = replace(SHORT_TRAINING_PERCEPTRON, input_divisor=1.0)
    relabelled_df = examples_df.selectExpr(
        "id", "features", "if(id = 7, 1 - label, label) AS label"
    )
    cases = [
        (examples_df, config),
        (relabelled_df, config),
        (examples_df, replace(config, seed=1)),
    ]
    assert len({fit_with_checkpoints(*case, str(tmp_path)).path for case in cases}) == 3
    with pytest.raises(ValueError, match="no examples"):
        fit_with_checkpoints(
            make_two_fold_examples(spark, 0), SHORT_TRAINING_PERCEPTRON, str(tmp_path)
        )


def test_dense_network_checkpoints_reduce_loss_and_converge(spark, data_dir, tmp_path):
    checkpoints_df = classification.dense_network_checkpoints(
        spark, data_dir, output=str(tmp_path)
    )
    _, train_losses, converged, _, _, accuracies = zip(
        *sorted(collect_sorted_rows(checkpoints_df))
    )
    assert list(train_losses) == sorted(train_losses, reverse=True)
    assert converged[-1] and not any(converged[:-1]) and accuracies[-1] > 0.75
