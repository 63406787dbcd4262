"""Tests for text encoders, word overlap and job recommendations."""

import logging
import math
import random

import numpy as np
import pytest

from hireloom.functions.arrays import normalize_rows
from hireloom.functions.vectors import cosine_similarity
from hireloom.operators import overlap
from hireloom.operators.candidates import strong
from hireloom.operators.encoders import TokenMeanEncoder
from hireloom.operators.matching import Matcher, SimilarityWeights
from hireloom.operators.search import SearchTuning
from hireloom.operators.sweep import BlockSizes
from hireloom.operators.tiles import TileLimits
from hireloom.plans import embeddings
from hireloom.queries import embeddings as embedding_queries
from hireloom.queries import embeddings_sql, matching_sql
from hireloom.queries import matching as matching_queries
from hireloom.schemas import RANKED_MATCH_SCHEMA
from hireloom.sources.tables import open_table
from tests.support import (
    assert_rows_equal,
    records,
    rows,
    run_sql,
    get_shuffled_columns,
    table,
)

TOKEN_VECTORS = [
    {"token": "x", "vector": [1, 0]},
    {"token": "y", "vector": [0, 1]},
    {"token": "k", "vector": [5, 5]},
]


@pytest.fixture
def matcher(spark):
    return Matcher(TokenMeanEncoder(table(spark, "token_vectors", TOKEN_VECTORS)))


def candidates(spark, *resumes):
    defaults = {
        "matched_score": 0.9,
        "career_objective": "x",
        "job_position_name": "Chef",
    }
    return table(
        spark,
        "resumes",
        [defaults | {"candidate_id": n} | resume for n, resume in enumerate(resumes)],
    )


def make_postings_df(spark, descriptions):
    return table(
        spark,
        "stored_postings",
        [{"id": n, "description": text} for n, text in descriptions],
    )


@pytest.mark.parametrize("route", ["broadcast", "joined"])
def test_token_mean_encoder_handles_edge_cases(spark, request, route):
    if route == "joined":
        request.getfixturevalue("nothing_is_small")
    cases = {
        None: [0, 0],
        "": [0, 0],
        "\t\n": [0, 0],
        " <X>éx_y\xa0": [2, 1],
        "xy \N{KELVIN SIGN}": [0, 0],
        "unlisted " * 127 + "x y": [1, 0],
    }
    encoder = TokenMeanEncoder(table(spark, "token_vectors", TOKEN_VECTORS))
    actual = rows(
        encoder.embed(
            make_postings_df(spark, enumerate(cases)), {"vector": "description"}
        ),
        "description",
        "vector",
    )
    assert {text: [value * 128 for value in vector] for text, vector in actual} == cases


def test_cosine_similarity_is_zero_for_zero_and_null_vectors(spark):
    vectors = [[2.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, 0.0], None]
    pairs_df = spark.createDataFrame(
        [([1.0, 0.0], vector) for vector in vectors], "a array<float>, b array<float>"
    )
    assert rows(pairs_df, cosine_similarity("a", "b")) == [
        (1,),
        (0,),
        (-1,),
        (0,),
        (0,),
    ]


def test_candidate_filter_requires_score_strictly_above_threshold(spark):
    resumes_df = candidates(
        spark, *({"matched_score": score} for score in (0.85, 0.850001, None, math.nan))
    )
    assert rows(strong(resumes_df), "candidate_id") == [(1,)]


def test_match_score_is_weighted_sum_of_three_cosine_similarities(spark, matcher):
    resumes_df = candidates(
        spark, {"skills": ["y", None], "responsibilities_1": "x x x y y y y"}
    )
    postings_df = make_postings_df(spark, [(7, "x")])
    assert_rows_equal(
        rows(matcher.pairs_scoring(resumes_df, postings_df, 0.52)),
        [(0, 7, 1.0, 0.0, 0.6, 0.52)],
    )
    assert rows(matcher.pairs_scoring(resumes_df, postings_df, 0.520001)) == []
    reweighted_matcher = Matcher(matcher.encoder, SimilarityWeights(-1, 2, 0.5))
    assert_rows_equal(
        rows(reweighted_matcher.best_postings(resumes_df, postings_df), "match_score"),
        [(-0.7,)],
    )
    assert rows(reweighted_matcher.score_histogram(resumes_df, postings_df)) == [
        (-14, 1)
    ]


def test_blockwise_scoring_returns_all_matches_without_shuffling_vectors(
    spark, matcher
):
    def make_text(n):
        return " ".join(["x"] * (n % 5) + ["y"] * (n % 7)) or None

    def compute_similarity(left, right):
        vectors = normalize_rows(
            np.array([[n % 5, n % 7] for n in (left, right)], float)
        )
        return vectors[0] @ vectors[1]

    resumes = [
        {
            "career_objective": make_text(n),
            "skills": [make_text(2 * n)],
            "responsibilities_1": make_text(3),
        }
        for n in range(40)
    ]
    resumes_df = candidates(spark, *resumes)
    postings_df = make_postings_df(spark, [(n, make_text(n)) for n in range(150)])
    similarities = [
        (
            c,
            p,
            compute_similarity(c, p),
            compute_similarity(2 * c, p),
            compute_similarity(c, 3),
        )
        for c in range(40)
        for p in range(150)
    ]
    scored_pairs = [
        (*pair, np.dot(pair[2:], SimilarityWeights())) for pair in similarities
    ]

    blockwise_matcher = Matcher(
        matcher.encoder, tuning=SearchTuning(step=BlockSizes(15, 8))
    )
    result_df = blockwise_matcher.pairs_scoring(resumes_df, postings_df)
    assert_rows_equal(
        rows(result_df), [pair for pair in scored_pairs if round(pair[-1], 6) >= 0.75]
    )
    assert get_shuffled_columns(result_df.repartition("id")) == set(result_df.columns)
    assert (
        rows(blockwise_matcher.pairs_scoring(resumes_df, postings_df.filter("id < 0")))
        == []
    )


def test_score_ties_are_broken_by_lowest_posting_id(spark, matcher):
    postings_df = make_postings_df(
        spark, [(-n, "x" if n % 2 else f"x x unlisted{n}") for n in range(900)]
    )
    assert_rows_equal(
        rows(matcher.best_postings(candidates(spark, {}), postings_df), "rank", "id"),
        [(rank, rank - 900) for rank in range(1, 11)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "recommend_jobs",
        "top_candidates_per_posting",
        "recommend_within_overlap",
        "strong_matches",
        "top_matches_stream",
    ],
)
def test_pruned_tiled_search_matches_reference_sql(spark, data_dir, monkeypatch, name):
    tuning = SearchTuning(always_prune=True, sides=TileLimits(50, 200))
    monkeypatch.setattr(
        matching_queries, "Matcher", lambda encoder: Matcher(encoder, tuning=tuning)
    )
    expected = run_sql(getattr(matching_sql, name.upper()), data_dir).to_pylist()
    assert_rows_equal(
        records(getattr(matching_queries, name)(spark, data_dir)), expected
    )


def test_overlap_counts_match_brute_force_for_short_and_long_texts(spark):
    rng = random.Random(1)
    words = ["", *"abcdefghijklmnopqrstuvw"]

    def make_texts(count):
        return [None] + [
            " ".join(rng.choices(words, k=rng.randrange(14))) for _ in range(count)
        ]

    titles = make_texts(120)
    positions = make_texts(40)
    hits_df = table(spark, "posting_hits", [{"title": title} for title in titles])
    resumes_df = candidates(
        spark, *({"job_position_name": position} for position in positions)
    )
    expected_count = sum(
        bool(set(a.split(" ")) & set(b.split(" ")))
        for a in titles[1:]
        for b in positions[1:]
    )
    assert (
        dict(rows(overlap.compute_funnel_counts(hits_df, resumes_df)))[
            "overlapping_pairs"
        ]
        == expected_count
    )
    assert (
        sum(
            count
            for (count,) in rows(
                overlap.find_overlap_pairs(hits_df, resumes_df), "pairs"
            )
        )
        == expected_count
    )


def test_embedding_store_encodes_each_text_once(spark, matcher, tmp_path):
    def append_texts(*texts):
        return embeddings.append_new_embeddings(
            make_postings_df(spark, enumerate(texts)), matcher.encoder, tmp_path
        ).rows

    assert [
        append_texts("x", "x", None),
        append_texts("x", "X", ""),
        append_texts("x", "X", ""),
    ] == [1, 2, 0]
    assert_rows_equal(
        rows(open_table(spark, str(tmp_path)), "description"), [("",), ("X",), ("x",)]
    )


def test_approximate_top_k_is_complete_and_deterministic_with_exact_scores_and_high_recall(
    spark, data_dir
):
    exact_rows = run_sql(matching_sql.RECOMMEND_JOBS_STREAM, data_dir).to_pylist()
    cutoff_scores = {
        row["candidate_id"]: row["match_score"]
        for row in exact_rows
        if row["rank"] == 10
    }
    exact_scores = {
        (row["candidate_id"], row["id"]): row["match_score"] for row in exact_rows
    }
    actual = rows(matching_queries.recommend_jobs_approx(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(row["candidate_id"], row["rank"]) for row in exact_rows],
    )
    assert len(
        {(candidate_id, posting_id) for candidate_id, _, posting_id, _ in actual}
    ) == len(actual)
    for candidate_id, _, posting_id, score in actual:
        assert score == pytest.approx(
            exact_scores.get((candidate_id, posting_id), score), abs=1e-9
        )
    assert (
        np.mean(
            [
                score >= cutoff_scores[candidate_id] - 1e-6
                for candidate_id, _, _, score in actual
            ]
        )
        >= 0.9
    )
    assert_rows_equal(
        rows(matching_queries.recommend_jobs_approx(spark, data_dir)), actual
    )


def test_posting_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    reference_embeddings = run_sql(embeddings_sql.EMBED_POSTINGS, data_dir).sort_by(
        "id"
    )
    actual = sorted(rows(embedding_queries.cluster_postings(spark, data_dir)))
    assert [row[0] for row in actual] == reference_embeddings["id"].to_pylist()
    vectors = normalize_rows(np.array(reference_embeddings["embedding"].to_pylist()))
    assert [row[1:] != (None, None) for row in actual] == vectors.any(axis=1).tolist()

    vectors = vectors[vectors.any(axis=1)]
    _, clusters, distances = map(
        np.array, zip(*(row for row in actual if row[1] is not None))
    )
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(16)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(vectors)), clusters], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98
    assert np.sum(distances**2) <= 0.65 * np.sum((vectors - vectors.mean(axis=0)) ** 2)
    assert_rows_equal(rows(embedding_queries.cluster_postings(spark, data_dir)), actual)


def test_broadcast_and_join_strategies_produce_identical_embeddings(spark, request):
    rng = np.random.default_rng(0)
    token_vectors = [
        {"token": f"t{n}", "vector": rng.normal(size=4).tolist()} for n in range(50)
    ]
    postings_df = make_postings_df(
        spark,
        [
            (n, " ".join(f"t{token}" for token in rng.integers(50, size=128)))
            for n in range(40)
        ],
    )

    def compute_embeddings():
        encoder = TokenMeanEncoder(table(spark, "token_vectors", token_vectors))
        return sorted(
            rows(encoder.embed(postings_df, {"vector": "description"}), "id", "vector")
        )

    expected = compute_embeddings()
    request.getfixturevalue("nothing_is_small")
    assert compute_embeddings() == expected


@pytest.mark.parametrize("always_prune", [False, True])
def test_incremental_batch_returns_only_changed_ranks(spark, matcher, always_prune):
    matcher = Matcher(
        matcher.encoder, list_length=2, tuning=SearchTuning(always_prune=always_prune)
    )
    profiles = matcher.profiles(candidates(spark, {}, {"career_objective": "y"}, {}))
    stored_ranks = [
        (0, 1, 1, 0.4),
        (0, 2, 2, 0.1),
        (1, 1, 3, 0.4),
        (1, 2, 4, 0.3),
        (2, 1, 1, 0.4),
        (2, 2, 5, 0.4),
    ]
    changed_df = matcher.changed_ranks(
        profiles,
        spark.createDataFrame(stored_ranks, RANKED_MATCH_SCHEMA),
        make_postings_df(spark, [(5, "x")]),
    )
    assert_rows_equal(rows(changed_df), [(0, 2, 5, 0.4)])
