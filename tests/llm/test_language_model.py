"""Test the GRU forward and backward passes, exact token counts and held-out likelihood."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hireloom.llm import gru, queries
from hireloom.llm.language_model import score_documents
from hireloom.llm.vocabulary import build_vocabulary, encode
from tests.llm.support import collect_by_doc_id, documents, prose
from tests.support import rows, read_records

HIDDEN_UNITS = 3


@pytest.fixture(scope="module")
def weights():
    sample_noise = np.random.default_rng(0).normal
    initial_weights, _ = gru.init_weights(np.ones(gru.SYMBOLS), HIDDEN_UNITS)
    return {
        name: values + sample_noise(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def reference_sequence_score(weights, symbols):
    state = np.zeros(HIDDEN_UNITS)
    prev_symbol = gru.END
    log_likelihood = 0.0
    for symbol in symbols:
        state = state * (prev_symbol != gru.END)
        input_proj = np.split(
            weights["input"] @ weights["embedding"][prev_symbol]
            + weights["gate_bias"][:, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, gru.CLASS_SIZE)
        for matrix, target in (
            (weights["classes"], class_id),
            (weights["members"][class_id], member_id),
        ):
            logits = matrix @ np.append(state, 1)
            log_likelihood += logits[target] - np.logaddexp.reduce(logits)
        prev_symbol = symbol
    return log_likelihood


def reference_token_stats(docs):
    """Yield (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) for each (doc_id, held_out, text) row."""
    lowercased = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for _, _, text in docs
    )
    tokenized_docs = [
        [*re.findall(r"[^\x20\x09-\x0D]+", text), None] for text in lowercased
    ]
    counts = Counter(
        token
        for doc, tokens in zip(docs, tokenized_docs)
        if not doc[1]
        for token in tokens
    )
    total = counts.total()
    for doc, tokens in zip(docs, tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield *doc[:2], len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def assert_token_stats_match(actual, docs):
    for row, expected in zip(
        sorted(actual), sorted(reference_token_stats(docs)), strict=True
    ):
        assert row[:5] == expected[:5] and row[5] == pytest.approx(
            expected[5], rel=1e-9
        )
        assert -math.inf < row[6] < 0


def test_hidden_state_carries_across_scoring_windows(weights, monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 8)
    monkeypatch.setattr(gru, "_SCORING_LANES", 3)
    sample_ints = np.random.default_rng(1).integers
    docs = [
        np.append(sample_ints(1, gru.SYMBOLS, size), gru.END).astype(np.int16)
        for size in (5, 0, 70, 1, 9, 9, 30)
    ]
    actual = gru.log_likelihoods(
        weights, np.concatenate(docs), np.array(list(map(len, docs)))
    )
    assert np.allclose(actual, [reference_sequence_score(weights, doc) for doc in docs])


def test_gradients_match_finite_differences(weights):
    sequences = np.array([[5, 700, 0, 5, 4000, 64], [9, 9, 65, 0, -1, -1]], np.int16)
    inputs = np.maximum(np.pad(sequences[:, :-1], ((0, 0), (1, 0))), 0)
    gradients, _ = gru.compute_window_gradients(
        weights, inputs.T.copy(), sequences.T.copy(), np.zeros((HIDDEN_UNITS, 2))
    )
    for name, values in weights.items():
        perturbation = np.random.default_rng(2).normal(0, 1e-6, values.shape)
        score_minus, score_plus = (
            sum(
                reference_sequence_score(
                    weights | {name: values + sign * perturbation}, seq[seq >= 0]
                )
                for seq in sequences
            )
            for sign in (-1, 1)
        )
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            (score_minus - score_plus) / 2, rel=1e-4
        ), name


@pytest.mark.parametrize("common_tokens", [10, 10_000])
def test_symbol_mass_is_sum_of_smoothed_token_counts(spark, common_tokens):
    text = f"{prose(5000, 1, 'abcdé😀')} {'x' * 99}".lower()
    counts = Counter(text.split())
    vocabulary = build_vocabulary(documents(spark, [text]), common_tokens)
    symbols = encode(
        pa.array([" ".join(counts)]), vocabulary.common, vocabulary.masses
    )["symbols"][0].as_py()
    masses = np.bincount(
        np.frombuffer(symbols, np.int16),
        [count + 1 for count in (*counts.values(), 1)],
        gru.SYMBOLS,
    )
    assert (vocabulary.masses - masses).tolist() == [0] * 3072 + [1] * 1024


@pytest.mark.parametrize("held_out", [(2, 3), range(9)])
def test_counts_are_exact_for_edge_case_rows_and_joined_tokens(
    spark, nothing_is_small, held_out
):
    texts = [
        *enumerate(
            [
                None,
                " \t",
                "A É new " + "z" * 80,
                "",
                "a a é b </s> " + "z" * 80,
                prose(20_000, 1),
            ]
        )
    ]
    texts.append(texts[4])
    docs_df = documents(spark, texts, row=1, token=2, count=3, held_out=4)
    scores_df = score_documents(
        docs_df, F.when(F.col("doc_id").isin(*held_out), True), common_tokens=3
    )
    assert_token_stats_match(
        rows(scores_df), [(doc_id, doc_id in held_out, text) for doc_id, text in texts]
    )


def test_learns_word_order_across_many_shards(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{(start + offset) % 30}" for offset in range(60))
        for start in range(600)
    ]
    docs_df = documents(
        spark, [*texts, texts[7], " ".join(rng.sample(texts[7].split(), 60))]
    )
    scores = collect_by_doc_id(
        score_documents(docs_df, F.col("doc_id") >= 600, shard_tokens=1500), "score"
    )
    assert scores[600] > -30 and scores[601] < -90


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    docs = read_records(data_dir, "documents")
    actual = rows(queries.language_model_scores(spark, data_dir))
    assert_token_stats_match(
        actual,
        [
            (doc["doc_id"], zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2, doc["text"])
            for doc in docs
        ],
    )
    base_score, model_score = np.sum([row[5:] for row in actual if row[1]], axis=0)
    assert model_score > 0.93 * base_score
