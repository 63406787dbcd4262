"""Data-parallel training of the match regressor.

In each epoch, every shard of the examples runs RMSprop from the same parameters, and the results are
averaged, weighted by row count (McMahan et al., "Communication-Efficient Learning of Deep Networks from
Decentralized Data", 2017). A shard updates and returns only the first-layer rows of the features it contains.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hireloom.functions import network
from hireloom.functions.arrays import to_vectors
from hireloom.operators.examples import Examples, TrainingSettings
from hireloom.operators.first_layer import FirstLayer, create_first_layer
from hireloom.runtime import is_broadcastable


class Trial(NamedTuple):
    """Configuration of one network: its learning rate and the split or fold held out from training."""

    learning_rate: float
    held_out: int


class TrainingState(NamedTuple):
    """Model parameters and RMSprop state for all trials.

    Both ``rest`` and each row of ``first`` hold the parameters followed by the mean squared gradients,
    each ordered by trial.
    """

    first: FirstLayer
    rest: np.ndarray


class Trainer:
    """Trains multiple networks in a shared pass over the examples."""

    def __init__(
        self, examples: Examples, trials: Sequence[Trial], settings: TrainingSettings
    ):
        self._examples = examples
        self._trials = trials
        self._settings = settings
        self.widths = (examples.inputs, *settings.hidden, 1)
        held_out_rows = examples.part_rows[[trial.held_out for trial in trials]]
        self.rows = np.column_stack(
            [examples.part_rows.sum() - held_out_rows, held_out_rows]
        )
        if not self.rows[:, 0].all():
            raise ValueError("Training needs résumés with a finite matched_score.")

    def start(self) -> TrainingState:
        """Return the initial training state for all trials."""
        sums = self._examples.part_label_sums
        means = [
            (sums.sum() - sums[trial.held_out]) / rows
            for trial, rows in zip(self._trials, self.rows[:, 0])
        ]
        widths = self.widths
        seed = self._settings.seed
        num_trials = len(self._trials)

        def init_rows(features: np.ndarray) -> np.ndarray:
            rows = np.tile(
                network.init_first_layer_rows(features, widths, seed), num_trials
            )
            return np.hstack([rows, np.zeros_like(rows)])

        rest = np.stack(
            [
                network.init_remaining_parameters(widths, round(mean, 6), seed)
                for mean in means
            ]
        )
        return TrainingState(
            create_first_layer(self._examples, init_rows),
            np.stack([rest, np.zeros_like(rest)]),
        )

    def errors(self, state: TrainingState) -> np.ndarray:
        """Return each trial's training MSE and held-out MSE (NaN if it has no held-out rows)."""
        return self._pass(state, None, measure=True)[1]

    def epoch(self, state: TrainingState, epoch: int) -> TrainingState:
        """Train for one epoch and return the updated state."""
        return self._pass(state, epoch, measure=False)[0]

    def measured_epoch(
        self, state: TrainingState, epoch: int
    ) -> tuple[TrainingState, np.ndarray]:
        """Train for one epoch and return the updated state and the input state's ``errors``, in a single pass."""
        return self._pass(state, epoch, measure=True)

    def _pass(
        self, state: TrainingState, epoch: int | None, measure: bool
    ) -> tuple[TrainingState, np.ndarray]:
        task = _ShardPass(
            self._trials,
            self.rows[:, 0],
            self.widths,
            self._settings,
            state.rest,
            epoch,
            measure,
        )
        totals_size = self.rows.size + state.rest.size
        first, totals = state.first.after(
            task.run, math.ceil(totals_size / (self.rows.size * self.widths[1]))
        )
        if not np.isfinite(totals).all():
            raise FloatingPointError(
                "The loss is no longer finite; check the labels and the learning rate."
            )
        squared_errors, rest_delta = np.split(
            totals.ravel()[:totals_size], [self.rows.size]
        )
        rest = (state.rest + rest_delta.reshape(state.rest.shape)).astype(np.float32)
        return TrainingState(first, rest), squared_errors.reshape(-1, 2) / np.where(
            self.rows > 0, self.rows, np.nan
        )


class _ShardPass(NamedTuple):
    """Per-shard task that evaluates the networks, trains them for one ``epoch``, or both."""

    trials: Sequence[Trial]
    training_rows: np.ndarray
    widths: Sequence[int]
    settings: TrainingSettings
    rest: np.ndarray
    epoch: int | None
    measure: bool

    def run(
        self, shard: pa.Table, features: np.ndarray, rows: np.ndarray
    ) -> pa.RecordBatch:
        """Return the shard's weighted deltas for ``rows`` (if training), then its squared errors and ``rest`` deltas."""
        shard = shard.sort_by("candidate_id")
        active = shard["active"].combine_chunks()
        labels = shard["label"].to_numpy()
        parts = shard["part"].to_numpy()
        # Remap feature IDs to local indices, since the local networks take only this shard's features as inputs.
        local_active = pa.ListArray.from_arrays(
            active.offsets, np.searchsorted(features, active.values)
        )
        widths = (len(features), *self.widths[1:])
        num_trials = len(self.trials)
        first = rows.reshape(len(features), 2, num_trials, widths[1])

        # The first layer grows with the vocabulary, so write its deltas directly into the output buffer.
        extra_rows = math.ceil((2 * num_trials + self.rest.size) / rows.shape[1])
        row_ids = np.append(
            features[:0] if self.epoch is None else features,
            self.widths[0] + np.arange(extra_rows),
        )
        values = np.zeros((len(row_ids), rows.shape[1]), np.float32)
        squared_errors, rest_delta, _ = np.split(
            values[-extra_rows:].ravel(),
            [2 * num_trials, 2 * num_trials + self.rest.size],
        )
        first_delta = values[:-extra_rows].reshape(-1, *first.shape[1:])
        rest_delta = rest_delta.reshape(self.rest.shape)
        for i, (learning_rate, held_out) in enumerate(self.trials):
            global_state = first[:, :, i].swapaxes(0, 1), self.rest[:, i]
            local_state = np.hstack([block.reshape(2, -1) for block in global_state])
            if self.measure:
                residuals = (
                    network.predict(
                        network.as_layers(local_state[0], widths), local_active
                    )
                    - labels
                )
                squared_errors[2 * i : 2 * i + 2] = np.bincount(
                    parts == held_out, residuals**2, minlength=2
                )
            if self.epoch is not None:
                # Clamp at zero: on a large shard, an inactive parameter's mean squared gradient decays to
                # nearly zero, and rounding errors in the deltas can make it negative.
                np.maximum(local_state[1], 0, out=local_state[1])
                rng = np.random.default_rng([self.settings.seed, self.epoch])
                train_indices = rng.permutation(np.flatnonzero(parts != held_out))
                train_data = (
                    local_active.take(train_indices),
                    labels[train_indices].astype(np.float32),
                )
                network.run_rmsprop(
                    *local_state,
                    widths,
                    *train_data,
                    learning_rate,
                    self.settings.batch_rows
                )
                deltas = first_delta[:, :, i].swapaxes(0, 1), rest_delta[:, i]
                for delta, before, after in zip(
                    deltas,
                    global_state,
                    np.hsplit(local_state, [len(features) * widths[1]]),
                ):
                    np.subtract(after.reshape(before.shape), before, out=delta)
                    delta *= len(train_indices) / self.training_rows[i]
        return pa.record_batch({"feature": row_ids, "values": to_vectors(values)})


def _compute_validation_errors(
    examples: Examples, trials: Sequence[Trial], settings: TrainingSettings
) -> Iterator[float]:
    """Train each trial and yield its final MSE on its held-out rows.

    A task holds the first layers of all networks in its pass, so trials are grouped to fit the broadcast limits.
    """
    trial_bytes = 2 * examples.inputs * (*settings.hidden, 1)[0] * np.float32().itemsize
    group_size = max(
        (n for n in range(1, len(trials) + 1) if is_broadcastable(n, n * trial_bytes)),
        default=1,
    )
    for start in range(0, len(trials), group_size):
        trainer = Trainer(examples, trials[start : start + group_size], settings)
        state = trainer.start()
        for epoch in range(settings.epochs):
            state = trainer.epoch(state, epoch)
        yield from trainer.errors(state)[:, 1]


def cross_validate(
    examples: Examples, learning_rates: Sequence[float], settings: TrainingSettings
) -> DataFrame:
    """Return the validation MSE per learning rate and fold; ``chosen`` marks the rate with the lowest mean MSE."""
    rates = sorted(learning_rates)
    folds = range(len(examples.part_rows))
    trials = [Trial(rate, fold) for rate in rates for fold in folds]
    errors = np.fromiter(_compute_validation_errors(examples, trials, settings), float)
    best_rate = rates[np.nanmean(errors.reshape(len(rates), -1), axis=1).argmin()]
    results = {
        "learning_rate": [
            np.format_float_positional(trial.learning_rate) for trial in trials
        ],
        "fold": pa.array([trial.held_out for trial in trials], pa.int32()),
        "fold_rows": examples.part_rows[[trial.held_out for trial in trials]],
        "mse": pa.array(errors, from_pandas=True),
        "chosen": [trial.learning_rate == best_rate for trial in trials],
    }
    return examples.frame.sparkSession.createDataFrame(pa.table(results))
