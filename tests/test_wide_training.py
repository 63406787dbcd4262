"""Tests for training with a large skill vocabulary, where the first layer dominates task memory and output size."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from hireloom import runtime
from hireloom.functions.arrays import to_vectors
from hireloom.operators.examples import (
    Examples,
    TrainingSettings,
    build_train_test_examples,
)
from hireloom.operators.features import build_vocabulary
from hireloom.operators.first_layer import BroadcastLayer, _sum_updates_by_feature
from hireloom.operators.training import Trainer, Trial
from hireloom.plans import model
from tests.support import assert_rows_equal, rows, table

NUM_FEATURES = 40_000
FAST_SETTINGS = TrainingSettings(hidden=(8, 4), epochs=1, shards=2)


@pytest.fixture(scope="module")
def resumes(spark):
    input_rows = [
        {"candidate_id": n, "skills": [f"s{n % 50}"], "matched_score": n % 5 / 5}
        for n in range(200)
    ]
    return table(spark, "resumes", input_rows)


def profile_wide_shard_pass(action):
    """Run ``action`` on a wide shard and return the task's output rows and peak memory as a multiple of first-layer size."""
    active_features = np.arange(NUM_FEATURES).reshape(-1, 20)
    ids = np.arange(len(active_features))
    shard = pa.table(
        {
            "candidate_id": ids,
            "active": to_vectors(active_features),
            "label": ids % 7 / 7,
            "part": ids % 2,
        }
    )
    examples = Examples(
        None,
        NUM_FEATURES,
        1,
        np.bincount(ids % 2),
        np.bincount(ids % 2, ids % 7 / 7),
        0,
    )
    trainer = Trainer(examples, [Trial(0.001, held_out=1)], TrainingSettings())
    profile = SimpleNamespace()
    state = trainer.start()

    def run_locally(task, num_extra_rows):
        tracemalloc.start()
        try:
            profile.sent = task(shard, active_features.ravel(), state.first.rows)
            profile.layers = (
                tracemalloc.get_traced_memory()[1] / state.first.rows.nbytes
            )
        finally:
            tracemalloc.stop()
        return state.first, np.zeros((num_extra_rows, state.first.rows.shape[1]))

    action(trainer, state._replace(first=SimpleNamespace(after=run_locally)))
    return profile


def test_task_peak_memory_is_bounded_relative_to_first_layer_size():
    assert (
        profile_wide_shard_pass(
            lambda trainer, state: trainer.measured_epoch(state, 0)
        ).layers
        < 3.5
    )


def test_updates_are_summed_across_batches_in_double_precision(spark, settings):
    settings(execution_arrow_maxRecordsPerBatch=3)
    updates = [
        (feature, [1.0, delta])
        for feature in range(9)
        for delta in [2.0**30] + [1.0] * feature
    ]
    totals_df = _sum_updates_by_feature(
        spark.createDataFrame(updates, "feature long, values array<float>")
    )
    assert_rows_equal(
        rows(totals_df),
        [(feature, [feature + 1, 2**30 + feature]) for feature in range(9)],
    )


def test_evaluation_emits_no_first_layer_rows():
    assert (
        profile_wide_shard_pass(Trainer.errors).sent["feature"].to_numpy().min()
        == NUM_FEATURES
    )


def test_evaluation_does_not_copy_first_layer(resumes, nothing_is_small):
    trainer = Trainer(
        build_train_test_examples(resumes, build_vocabulary(resumes), FAST_SETTINGS),
        [Trial(0.001, held_out=1)],
        FAST_SETTINGS,
    )
    state = trainer.start()
    evaluated_state, errors = trainer._pass(state, None, measure=True)
    assert evaluated_state.first is state.first
    assert np.array_equal(errors, trainer.measured_epoch(state, 0)[1])


def test_trials_exceeding_broadcast_limit_run_in_groups_with_same_errors(
    resumes, monkeypatch
):
    expected = rows(model.tune_learning_rate(resumes, settings=FAST_SETTINGS))
    layers, run_epoch = [], Trainer.epoch

    def record_first_layer(trainer, state, epoch):
        layers.append(state.first)
        return run_epoch(trainer, state, epoch)

    layer_bytes = 50 * 8 * 2 * 4
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 4 * layer_bytes)
    monkeypatch.setattr(Trainer, "epoch", record_first_layer)
    assert_rows_equal(
        rows(model.tune_learning_rate(resumes, settings=FAST_SETTINGS)), expected
    )
    assert all(isinstance(layer, BroadcastLayer) for layer in layers)
    assert [layer.rows.nbytes / layer_bytes for layer in layers] == [4, 4, 1]
