"""Tests for training with thousands of steps per shard, where mean squared gradients of inactive weights decay to zero."""

import numpy as np
import pytest

from hireloom.operators.examples import TrainingSettings
from hireloom.plans import model, workflows
from tests.support import rows, table

NUM_ROWS = 8400
LONG_SHARD_SETTINGS = TrainingSettings(hidden=(8, 4), epochs=4, batch_rows=1, shards=3)


def skills(row_no):
    """Return a common skill that determines the label and a rare skill unique to the row."""
    return [f"common{row_no % 7}", f"rare{row_no}"]


def label(row_no):
    return row_no % 7 / 7


MAX_MSE = 0.8 * np.var([label(row_no) for row_no in range(NUM_ROWS)])


def assert_mse_below_threshold(predictions_df):
    labels, predictions = np.transpose(
        rows(predictions_df, "matched_score", "prediction")
    )
    assert len(labels) == NUM_ROWS and np.mean((predictions - labels) ** 2) < MAX_MSE


def test_convert_and_train_converges_on_long_shards(spark, tmp_path):
    cells = [
        {"row_no": n, "skills": repr(skills(n)), "matched_score": repr(label(n))}
        for n in range(NUM_ROWS)
    ]
    assert_mse_below_threshold(
        workflows.convert_and_train(
            table(spark, "resume_cells", cells), str(tmp_path), LONG_SHARD_SETTINGS
        )
    )


@pytest.fixture(scope="module")
def resumes(spark):
    resume_records = [
        {"candidate_id": n, "skills": skills(n), "matched_score": label(n)}
        for n in range(NUM_ROWS)
    ]
    return table(spark, "resumes", resume_records)


def test_train_converges_on_long_shards(resumes, tmp_path):
    assert_mse_below_threshold(model.train(resumes, tmp_path, LONG_SHARD_SETTINGS))


def test_losses_stay_finite_and_decrease_on_long_shards(resumes, tmp_path):
    history = np.array(
        sorted(rows(model.fit(resumes, tmp_path, LONG_SHARD_SETTINGS).history))
    )
    assert history[:, 0].tolist() == [0, 1, 2, 3, 4] and np.isfinite(history).all()
    assert (history[-1, 1:3] < MAX_MSE).all()


def test_every_cross_validation_fold_converges_on_long_shards(resumes):
    fold_mses = rows(
        model.tune_learning_rate(resumes, [0.001], settings=LONG_SHARD_SETTINGS), "mse"
    )
    assert len(fold_mses) == 3 and np.max(fold_mses) < MAX_MSE
