"""Test the Bradley-Terry quality model's fit, quantile threshold and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import queries
from hireloom.llm.quality import fit_bradley_terry, rank_quality
from hireloom.llm.quality_features import extract_text_features
from tests.llm.support import collect_by_doc_id, documents, prose
from tests.support import assert_rows_equal, rows, read_records

# Every fourth text is deliberately corrupted.
CORRUPTION_FUNCTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: "buy now " * 30,
    lambda text: "#$% ".join(text),
)
TEXTS = [
    CORRUPTION_FUNCTIONS[n % 3](prose(30 + n, n)) if n % 4 == 0 else prose(30 + n, n)
    for n in range(120)
]


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, quality int").selectExpr(
        "*", "'clash' AS text"
    )


@pytest.fixture(scope="module")
def half_labelled(spark):
    return labels(
        spark,
        [(n, int(n % 4 > 0)) for n in range(60)]
        + [(None, 0), (61, None), (1, 1), (9999, 0)],
    )


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ weights))
    assert np.allclose(
        fit_bradley_terry(np.where(first_wins[:, None], differences, -differences)),
        weights,
        atol=0.06,
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a", "", "a b c d e a b c d e", "B C", " "]
    assert (
        extract_text_features(pa.array(texts))
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()


def test_scores_unlabelled_and_edge_case_rows(spark, half_labelled):
    edge_cases = [
        None,
        "",
        prose(40_000, 1),
        prose(2000, 1) + " BUY!!" * 40_000,
        (1, TEXTS[1]),
        (None, TEXTS[0]),
    ]
    docs_df = documents(
        spark, TEXTS + edge_cases, score=1, strength=2, positive=3, quality=4
    )
    model, scores_df = rank_quality(docs_df, half_labelled)
    predictions = collect_by_doc_id(scores_df, "predicted")
    scores = collect_by_doc_id(scores_df, "score")
    assert [predictions[n] for n in range(120)] == [int(n % 4 > 0) for n in range(120)]
    assert (predictions[122], predictions[123], predictions[None]) == (1, 0, 0)
    assert scores[120] == scores[121] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert_rows_equal(
        rows(docs_df.filter(model.accepts("text")), "doc_id"),
        rows(scores_df.filter("predicted = 1"), "doc_id"),
    )
    assert_rows_equal(
        rows(rank_quality(docs_df.repartition(5), half_labelled).scores),
        rows(scores_df),
    )


def test_rejects_requested_fraction(spark, half_labelled):
    scores_df = rank_quality(
        documents(spark, TEXTS), half_labelled, reject_share=0.6, max_examples=40
    ).scores
    assert abs(scores_df.filter("predicted = 0").count() - 72) <= 1


@pytest.mark.parametrize("marks, kept", [([], 8), ([(1, 1)], 8), ([(0, 0)], 0)])
def test_all_documents_tie_without_preference_pairs(spark, marks, kept):
    assert (
        rank_quality(documents(spark, TEXTS[:8]), labels(spark, marks))
        .scores.filter("predicted = 1")
        .count()
        == kept
    )


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_records(data_dir, "labels")
        if row["quality"] is not None
    }
    predictions = collect_by_doc_id(
        queries.quality_scores(spark, data_dir).filter("held_out"), "predicted"
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == true_labels[doc_id]
                for doc_id in predictions.keys() & true_labels.keys()
            ]
        )
        > 0.97
    )
