"""Checkpointed training and learning rate tuning for the match regressor."""

import hashlib
import io
import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.network import as_layers
from hireloom.functions.resumes import (
    has_finite_score,
    distinct_resume_skills,
    required_skills,
)
from hireloom.operators.examples import (
    Examples,
    TrainingSettings,
    build_sharded_examples,
    build_train_test_examples,
)
from hireloom.operators.features import build_vocabulary, assign_fold, assign_split
from hireloom.operators.inference import build_weights_table, with_predictions
from hireloom.operators.ridge import fit_predict_ridge
from hireloom.operators.training import TrainingState, Trainer, Trial, cross_validate
from hireloom.runtime import run_concurrently
from hireloom.schemas import MODEL_WEIGHTS_SCHEMA
from hireloom.sources.folders import Folder
from hireloom.sources.output import OutputTable

log = logging.getLogger(__name__)

LEARNING_RATES = (0.0001, 0.001, 0.01)


class FitResult(NamedTuple):
    """A trained network's weights table, per-epoch error history and number of input features."""

    weights: DataFrame
    history: DataFrame
    features: int


class _EpochCheckpoints:
    """Per-epoch training checkpoints, keyed by a hash of the data and settings to isolate different runs."""

    def __init__(
        self,
        path: str,
        examples: Examples,
        settings: TrainingSettings,
        start: TrainingState,
    ):
        self._start = start
        run_key = repr(
            (
                replace(settings, epochs=0),
                examples.inputs,
                examples.checksum,
                type(start.first).__name__,
            )
        )
        run_id = hashlib.sha256(run_key.encode()).hexdigest()[:16]
        self._folder = Folder(examples.frame.sparkSession, f"{path}/{run_id}")

    def save(self, state: TrainingState, errors: list[np.ndarray]) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, rest=state.rest, errors=errors)
        name = f"{len(errors):06d}-{uuid.uuid4().hex}"
        self._folder.write_bytes(f"{name}/state.npz", buffer.getvalue())
        state.first.save(self._folder, name)
        self._folder.mark_complete(name)

    def latest(self, max_epochs: int) -> tuple[TrainingState, list[np.ndarray]]:
        for name in reversed(self._folder.names()):
            if int(name.partition("-")[0]) <= max_epochs and self._folder.is_complete(
                name
            ):
                saved = np.load(
                    io.BytesIO(self._folder.read_bytes(f"{name}/state.npz"))
                )
                return TrainingState(
                    self._start.first.restored(self._folder, name), saved["rest"]
                ), list(saved["errors"])
        return self._start, []


def fit(
    resumes: DataFrame,
    checkpoint_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> FitResult:
    """Fit the regressor on the training split, resuming from the last completed epoch in ``checkpoint_path``.

    The vocabularies are built before the train/test split. A non-finite loss raises ``FloatingPointError``.
    """
    vocabulary = build_vocabulary(resumes)
    examples = build_train_test_examples(resumes, vocabulary, settings)
    trainer = Trainer(examples, [Trial(settings.learning_rate, held_out=1)], settings)
    checkpoints = _EpochCheckpoints(
        checkpoint_path, examples, settings, trainer.start()
    )
    state, errors = checkpoints.latest(settings.epochs)
    for epoch in range(len(errors), settings.epochs):
        state, pre_epoch_errors = trainer.measured_epoch(state, epoch)
        log.info(
            "After %d epochs: train error %.6f, test error %.6f.",
            epoch,
            *pre_epoch_errors[0],
        )
        errors.append(pre_epoch_errors[0])
        checkpoints.save(state, errors)
    train_errors, test_errors = np.transpose([*errors, trainer.errors(state)[0]])
    history = {
        "epoch": pa.array(range(len(train_errors)), pa.int32()),
        "train_mse": train_errors,
        "test_mse": pa.array(test_errors, from_pandas=True),
        "train_rows": np.full(len(train_errors), examples.part_rows[0]),
        "test_rows": np.full(len(train_errors), examples.part_rows[1]),
    }
    first_layer = state.first.table().select(
        "feature", F.slice("values", 1, trainer.widths[1]).alias("weights")
    )
    weights = build_weights_table(
        first_layer,
        as_layers(state.rest[0, 0], (0, *trainer.widths[1:])),
        vocabulary.frame,
    )
    return FitResult(
        weights,
        resumes.sparkSession.createDataFrame(pa.table(history)),
        vocabulary.rows,
    )


def train(
    resumes: DataFrame, path: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit the regressor, save its ``weights`` and ``history`` under ``path``, and score the labelled résumés.

    Predictions are computed from the saved weights, so they match those of the reloaded model.
    """
    return train_with_feature_counts(resumes, path, settings).drop(
        "num_features", "active_features"
    )


def train_with_feature_counts(
    resumes: DataFrame, path: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Like ``train``, but also return the model's feature count and each résumé's active feature count."""
    spark = resumes.sparkSession
    fit_result = fit(resumes, f"{path}/progress", settings)
    saved_weights, _ = run_concurrently(
        spark,
        lambda: OutputTable(spark, f"{path}/weights", MODEL_WEIGHTS_SCHEMA).replace(
            fit_result.weights
        ),
        lambda: OutputTable(spark, f"{path}/history").replace(
            fit_result.history.coalesce(1)
        ),
    )
    return with_predictions(
        resumes.where(has_finite_score()), saved_weights.frame
    ).select(
        "candidate_id",
        assign_split(seed=settings.seed).alias("split"),
        "matched_score",
        F.lit(fit_result.features).alias("num_features"),
        (F.size(distinct_resume_skills()) + F.size(required_skills())).alias(
            "active_features"
        ),
        "prediction",
    )


def tune_learning_rate(
    resumes: DataFrame,
    learning_rates: Sequence[float] = LEARNING_RATES,
    folds: int = 3,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compare learning rates by cross-validation. Trials share passes over the data when model size allows."""
    fold_col = assign_fold(folds, settings.seed)
    examples = build_sharded_examples(
        resumes, build_vocabulary(resumes), fold_col, folds, settings
    )
    return cross_validate(examples, learning_rates, settings)


def fit_linear_baseline(
    resumes: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return predictions from a ridge baseline that uses the same features and split as the match regressor."""
    return fit_predict_ridge(
        build_train_test_examples(resumes, build_vocabulary(resumes), settings)
    )
