"""Test the toxicity clause grammar and the learned insult lexicon. The abusive sentences are synthetic test data."""

from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import queries
from hireloom.llm.insults import learn_insults
from hireloom.llm.toxicity import score_toxicity
from hireloom.llm.transducers import Arc, Transducer
from tests.llm.support import collect_by_doc_id, documents, prose
from tests.support import assert_rows_equal, rows, read_records

TOXIC_TEXTS = [
    "You are an IDIOT",
    "What a moron.",
    "I will kill you",
    "Go hang yourself!",
    "Not today, idiot",
    "It is not so. Idiot.",
    'She said "hello" and you are a jerk',
    "You are not smart but stupid",
    'She said "hello." You are a jerk',
    'Take the 5" nail you moron',
    'An open " mark\nyou moron " and another',
    "If you don't pay I will kill you",
    "I told you I will hurt you",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot",
    "You aren't stupid",
    "I will never hurt you",
    "He called her an idiot",
    "The note read “you idiot” in red",
    "I will kill the process",
    "The idiom and the jerky",
    'The note read "Go away. You idiot. I will kill you." in red',
    "He said I am an idiot",
    "I was called an idiot",
]
INDICES = st.integers(0, 2)
ARCS = st.builds(Arc, INDICES, INDICES, st.integers(0, 9))
TRANSDUCERS = st.builds(
    Transducer, st.lists(st.lists(ARCS, min_size=3, max_size=3), min_size=3, max_size=3)
)


@given(TRANSDUCERS, TRANSDUCERS, st.lists(INDICES))
@settings(deadline=None)
def test_composed_transducer_weight_matches_sequential_application(
    first, second, symbols
):
    state, outputs = 0, []
    for symbol in symbols:
        state, output, _ = first.arcs[state][symbol]
        outputs.append(output)
    assert first.compose(second).weigh(symbols) == first.weigh(symbols) + second.weigh(
        outputs
    )


def test_scores_depend_on_clause_context(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    scores = {
        texts[doc_id]: score
        for doc_id, score in collect_by_doc_id(
            score_toxicity(documents(spark, texts)), "score"
        ).items()
    }
    assert [text for text in texts if scores[text] >= 0.3] == TOXIC_TEXTS
    assert (
        scores["You are an IDIOT"] > scores["What a moron."]
        and scores["I will kill you"] > scores["Go hang yourself!"]
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "A jerk. B jerk.",
        (2, "A jerk. B jerk."),
        (None, f"{prose(50_000, 1, 'xyz')} You moron"),
    ]
    scores_df = score_toxicity(documents(spark, texts, score=1, found=2))
    expected = [
        (0, 0, 0, None),
        (1, 0, 0, None),
        *[(2, 1, 2, "a jerk .")] * 2,
        (None, 1, 1, "you moron"),
    ]
    assert_rows_equal(rows(scores_df.drop("score")), expected)


def test_learns_insult_stems_and_ignores_benign_words_and_duplicated_text(spark):
    clean_texts = [f"{prose(30, n)} {'zorblet' * (n % 20 == 0)}" for n in range(200)]
    toxic_texts = [f"{prose(30, -n)} zorb{n} zorb{n}x zorb{n}y" for n in range(1, 16)]
    duplicated_text = prose(40, 999)
    texts = clean_texts + toxic_texts + [f"{duplicated_text} zorb1"] * 12
    label_rows = [(n, int(n >= 200)) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
    ]
    docs_df = documents(spark, [*texts, None], toxic=1, positive=2)
    insults = learn_insults(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )
    predictions = collect_by_doc_id(
        score_toxicity(
            documents(spark, ["a zorbnew", "a zorblet", *duplicated_text.split()]),
            insults,
        ),
        "predicted",
    )
    assert (predictions.pop(0), predictions.pop(1)) == (1, 0) and sum(
        predictions.values()
    ) <= 3
    assert (
        learn_insults(
            docs_df, spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
        )
        == {}
    )


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.85), ("sf0.1", 0.98)])
def test_held_out_precision_and_recall(spark, data_root, scale, least):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, str(data_root / scale)).filter("held_out"),
        "predicted",
    )
    labels = [
        label
        for label in read_records(data_root / scale, "labels")
        if label["doc_id"] in predictions
    ]
    assert (
        fmean(label["toxic"] for label in labels if predictions[label["doc_id"]])
        >= least
    )
    # Some low-quality documents are labelled toxic but contain no abusive words, so full recall is only possible on high-quality ones.
    assert (
        fmean(
            predictions[label["doc_id"]]
            for label in labels
            if label["toxic"] and label["quality"]
        )
        >= least
    )
    assert fmean(
        predictions[label["doc_id"]] for label in labels if label["toxic"]
    ) >= min(least, 0.93)
