"""Tests for feature encoding, the network's numerical correctness and held-out accuracy."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hireloom.functions import network
from hireloom.operators import features
from hireloom.operators.examples import TrainingSettings, build_train_test_examples
from hireloom.operators.inference import with_predictions
from hireloom.operators.ridge import fit_predict_ridge
from hireloom.operators.training import Trainer
from hireloom.plans import model
from hireloom.queries import model as model_queries
from hireloom.sources.tables import open_table
from tests.support import assert_rows_equal, rows, read_records, table

LAYER_WIDTHS = (6, 5, 4, 1)
FAST_SETTINGS = TrainingSettings(hidden=(8, 4), epochs=3)


def make_initial_parameters():
    return np.append(
        network.init_first_layer_rows(np.arange(6), LAYER_WIDTHS, seed=1),
        network.init_remaining_parameters(LAYER_WIDTHS, 0.5, seed=1),
    )


@pytest.fixture(scope="module")
def resumes(spark):
    labelled = [
        {
            "candidate_id": n,
            "skills": [f"s{n % 7}", None, ""],
            "skills_required": f"s{n % 3}\n",
            "matched_score": n % 7 / 7,
        }
        for n in range(120)
    ]
    edge_cases = [
        {"candidate_id": -n, "matched_score": score}
        for n, score in enumerate([None, math.nan, math.inf, 0.5], 1)
    ]
    return table(spark, "resumes", labelled + edge_cases)


@pytest.fixture(scope="module")
def large(data_root):
    dataset_dir = str(data_root / "sf0.1")
    labels = np.array(
        [resume["matched_score"] for resume in read_records(dataset_dir, "resumes")],
        float,
    )
    return dataset_dir, labels[np.isfinite(labels)]


def test_vocabularies_are_separate_and_ordered_by_first_appearance(spark):
    input_rows = [
        {
            "candidate_id": 2**63 - 1,
            "skills_required": "d\nc",
            "matched_score": math.nan,
        },
        {
            "candidate_id": -(2**63),
            "skills": ["b", None, "a", "b"],
            "skills_required": "a\n\nc",
            "matched_score": 0.5,
        },
        {"candidate_id": 0},
    ]
    resumes_df = table(spark, "resumes", input_rows)
    vocabulary = features.build_vocabulary(resumes_df)
    expected = [
        ("held", "b", 0),
        ("held", "a", 1),
        ("required", "a", 0),
        ("required", "c", 1),
        ("required", "d", 2),
    ]
    assert_rows_equal(rows(features.index_terms_by_side(vocabulary)), expected)
    encoded_df = features.multi_hot_encode(resumes_df, vocabulary).drop("candidate_id")
    assert_rows_equal(
        rows(encoded_df), [(5, [0, 1, 2, 3], 0.5), (5, [3, 4], None), (5, [], None)]
    )


def test_split_holds_out_a_quarter_regardless_of_partitioning(spark):
    def collect_splits(num_partitions):
        ids_df = spark.range(10_000).toDF("candidate_id").repartition(num_partitions)
        return [
            split
            for _, split in sorted(
                rows(ids_df, "candidate_id", features.assign_split())
            )
        ]

    splits = collect_splits(1)
    assert splits == collect_splits(7)
    assert all(
        abs(half.count("test") - 1250) <= 2 * math.sqrt(5000)
        for half in (splits[:5000], splits[5000:])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = make_initial_parameters().astype(float)
    inputs = rng.integers(2, size=(9, 6)).astype(float)
    labels = rng.random(9)
    active_features = pa.array([np.flatnonzero(row) for row in inputs])

    def loss(values):
        return np.mean(
            (
                network.predict(
                    network.as_layers(values, LAYER_WIDTHS), active_features
                )
                - labels
            )
            ** 2
        )

    actual = network.gradients(
        network.as_layers(parameters, LAYER_WIDTHS), inputs, labels
    )
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert np.allclose(
        np.concatenate([grad.ravel() for grad in actual]), expected, atol=1e-7
    )


@pytest.mark.parametrize("batch_rows", [1, 4])
def test_sparse_updates_match_dense_rmsprop(batch_rows):
    rng = np.random.default_rng(0)
    inputs = (rng.random((30, 6)) < 0.2).astype(np.float32)
    labels = rng.random(30).astype(np.float32)
    actual, expected = (
        np.stack([initial := make_initial_parameters(), initial * 0]) for _ in range(2)
    )
    active_features = pa.array([np.flatnonzero(row) for row in inputs])
    network.run_rmsprop(
        *actual, LAYER_WIDTHS, active_features, labels, 0.001, batch_rows
    )
    for offset in range(0, 30, batch_rows):
        batch = slice(offset, offset + batch_rows)
        layer_grads = network.gradients(
            network.as_layers(expected[0], LAYER_WIDTHS), inputs[batch], labels[batch]
        )
        gradient = np.concatenate([grad.ravel() for grad in layer_grads])
        expected[1] = 0.99 * expected[1] + 0.01 * gradient**2
        expected[0] -= 0.001 * gradient / (np.sqrt(expected[1]) + 1e-8)
    assert np.allclose(actual, expected, rtol=1e-3, atol=1e-7)


def test_saved_model_reproduces_final_epoch_mse(spark, resumes, tmp_path, either_route):
    predictions_df = model.train(resumes, tmp_path, FAST_SETTINGS)
    squared_errors_df = predictions_df.selectExpr(
        "split", "pow(prediction - matched_score, 2) AS error"
    )
    mse_by_split = dict(rows(squared_errors_df.groupBy("split").avg("error")))
    epoch, train_mse, test_mse, train_rows, test_rows = max(
        rows(open_table(spark, f"{tmp_path}/history"))
    )
    assert (epoch, train_rows + test_rows) == (3, 121)
    assert (mse_by_split["train"], mse_by_split["test"]) == pytest.approx(
        (train_mse, test_mse), rel=1e-5
    )
    reloaded_df = with_predictions(resumes, open_table(spark, f"{tmp_path}/weights"))
    assert set(rows(predictions_df, "candidate_id", "prediction")) <= set(
        rows(reloaded_df, "candidate_id", "prediction")
    )
    assert len(set(rows(predictions_df, "prediction"))) <= 7 * 3 + 1


def test_interrupted_training_resumes_from_last_completed_epoch(
    resumes, tmp_path, monkeypatch, either_route
):
    expected = rows(model.fit(resumes, tmp_path / "unbroken", FAST_SETTINGS).history)
    started_epochs = []
    run_epoch = Trainer.measured_epoch

    def fail_once(trainer, state, epoch):
        started_epochs.append(epoch)
        if started_epochs == [0, 1, 2]:
            raise InterruptedError
        return run_epoch(trainer, state, epoch)

    monkeypatch.setattr(Trainer, "measured_epoch", fail_once)
    with pytest.raises(InterruptedError):
        model.fit(resumes, tmp_path / "stopped", FAST_SETTINGS)
    assert_rows_equal(
        rows(
            model.fit(
                resumes.repartition(5), tmp_path / "stopped", FAST_SETTINGS
            ).history
        ),
        expected,
    )
    assert started_epochs == [0, 1, 2, 2]
    model.fit(resumes.filter("candidate_id > 0"), tmp_path / "stopped", FAST_SETTINGS)
    assert started_epochs == [0, 1, 2, 2, 0, 1, 2]


def test_distributed_first_layer_matches_broadcast_first_layer(
    resumes, tmp_path, request
):
    expected = rows(model.fit(resumes, tmp_path / "collected", FAST_SETTINGS).history)
    request.getfixturevalue("nothing_is_small")
    assert_rows_equal(
        rows(model.fit(resumes, tmp_path / "summed", FAST_SETTINGS).history), expected
    )


def test_fit_is_independent_of_arrow_batch_size(spark, resumes, tmp_path, settings):
    expected = rows(
        model.fit(
            resumes, tmp_path / "whole", replace(FAST_SETTINGS, batch_rows=4, shards=2)
        ).history
    )
    settings(execution_arrow_maxRecordsPerBatch=7)
    assert_rows_equal(
        rows(
            model.fit(
                resumes,
                tmp_path / "cut",
                replace(FAST_SETTINGS, batch_rows=4, shards=2),
            ).history
        ),
        expected,
    )


def test_large_vocabulary_has_distinct_weights_per_term(spark, tmp_path):
    wide_df = spark.range(2100).selectExpr(
        "id AS candidate_id",
        "transform(sequence(0, 99), n -> concat('h', 100 * id + n)) AS skills",
        "IF(id % 2 = 0, 'Python', 'Tea') AS skills_required",
        "double(id % 2) AS matched_score",
    )
    fitted = model.fit(
        wide_df,
        tmp_path,
        replace(FAST_SETTINGS, epochs=2, batch_rows=4, learning_rate=0.01),
    )
    first_layer_df = fitted.weights.filter("kind IN ('held', 'required')")
    assert (
        fitted.features
        == first_layer_df.select("weights").distinct().count()
        == 210_002
    )
    assert max(rows(fitted.history, "epoch", "test_mse"))[1] < 0.8 * 0.25


def test_ridge_fit_matches_closed_form_solution(resumes, either_route):
    examples = build_train_test_examples(
        resumes, features.build_vocabulary(resumes), FAST_SETTINGS
    )
    example_rows = sorted(
        rows(examples.frame, "candidate_id", "active", "label", "part")
    )
    design = np.array(
        [
            [feature in row[1] for feature in range(examples.inputs)] + [1]
            for row in example_rows
        ],
        float,
    )
    labels = np.array([row[2] for row in example_rows])
    is_train = np.array([row[3] == 0 for row in example_rows])
    penalties = np.diag([3.0] * examples.inputs + [0.0])
    weights = np.linalg.solve(
        design[is_train].T @ design[is_train] + penalties,
        design[is_train].T @ labels[is_train],
    )
    actual = sorted(
        rows(fit_predict_ridge(examples, penalty=3.0), "candidate_id", "prediction")
    )
    assert np.allclose(
        [prediction for _, prediction in actual], design @ weights, atol=1e-6
    )


def test_fit_raises_on_non_finite_loss(resumes, tmp_path):
    with pytest.raises(FloatingPointError):
        model.fit(resumes, tmp_path, replace(FAST_SETTINGS, learning_rate=1e30))


@pytest.mark.parametrize(
    "query", [model_queries.train_match_model, model_queries.linear_match_baseline]
)
def test_models_beat_mean_baseline_on_test_split(spark, large, query):
    _, splits, labels, predictions = map(np.array, zip(*rows(query(spark, large[0]))))
    is_test = splits == "test"
    assert len(labels) == len(large[1]) and abs(
        is_test.sum() - len(labels) / 4
    ) <= 2 * math.sqrt(len(labels))
    assert np.mean((predictions - labels)[is_test] ** 2) < 0.8 * np.mean(
        (labels[~is_test].mean() - labels[is_test]) ** 2
    )


def test_train_and_test_mse_decrease_over_ten_epochs(spark, large):
    history = sorted(rows(model_queries.training_loss_history(spark, large[0])))
    assert [row[0] for row in history] == list(range(11))
    assert {sum(row[3:]) for row in history} == {len(large[1])}
    assert all(
        history[10][split] < min(history[0][split], 0.8 * large[1].var())
        for split in (1, 2)
    )


def test_tuning_selects_learning_rate_with_lowest_mean_mse(spark, large):
    results_df = model_queries.tune_match_model(spark, large[0])
    mse_by_rate = rows(
        results_df.groupBy("learning_rate", "chosen")
        .agg({"mse": "avg"})
        .orderBy("avg(mse)")
    )
    assert sorted(rate for rate, _, _ in mse_by_rate) == ["0.0001", "0.001", "0.01"]
    assert [chosen for _, chosen, _ in mse_by_rate] == [True, False, False]
    assert mse_by_rate[0][2] < 0.8 * large[1].var()
    assert sum(size for _, size in set(rows(results_df, "fold", "fold_rows"))) == len(
        large[1]
    )
