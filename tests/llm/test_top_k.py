"""Test term-at-a-time top-k search against a brute-force implementation."""

import math

import numpy as np
import pytest

from hireloom.llm.top_k import quantize, top_k_inner_product
from tests.support import assert_rows_equal, rows


def run_top_k_search(spark, vectors, k, **options):
    vectors_df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    sparse_df = quantize(
        vectors_df.selectExpr("*", "1 AS id", "2 AS rank"), "vec_id", "embedding", 4
    )
    return rows(
        top_k_inner_product(sparse_df.filter("id % 5 = 0"), sparse_df, k, **options)
    )


def brute_force_top_k(vectors, k):
    valid_vectors = [
        (vec_id, tuple(math.floor(4 * x) for x in vector))
        for vec_id, vector in vectors
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in {row for row in valid_vectors if row[0] % 5 == 0}:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("sizes", [{}, {"shard_postings": 200, "block_postings": 90}])
def test_matches_brute_force_with_ties_and_edge_case_rows(spark, sizes):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.4, (240, 6)) * (rng.random((240, 6)) < 0.6)
    embeddings[::3] = embeddings[0]
    vectors = list(enumerate(embeddings.tolist(), -40))
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [0.5, None],
        [math.nan],
        [-math.inf],
        [0.3] * 5000,
    ]
    vectors += [*zip(range(500, 600, 5), edge_cases), (None, [9.0]), *vectors[:7]]
    assert_rows_equal(
        run_top_k_search(spark, vectors, 7, **sizes), brute_force_top_k(vectors, 7)
    )


def test_scores_accumulate_across_rare_and_common_terms(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(0, 2, (200, 40)) * (
        rng.random((200, 40)) < np.geomspace(0.01, 1, 40)
    )
    vectors = list(enumerate(embeddings.tolist()))
    assert_rows_equal(
        run_top_k_search(spark, vectors, 7), brute_force_top_k(vectors, 7)
    )


@pytest.mark.parametrize("size", [1e4, 5e8])
def test_large_values_score_exactly_and_large_k_returns_all_candidates(spark, size):
    vectors = [
        (0, [size, 0.25]),
        (1, [size, 0.5]),
        (2, [size, 0.75]),
        (3, [-size, 0.0]),
    ]
    assert_rows_equal(
        run_top_k_search(spark, vectors, 20), brute_force_top_k(vectors, 20)
    )


def test_scores_saturate_at_int64_max(spark):
    assert run_top_k_search(spark, [(0, [1e15]), (1, [1e15])], 1) == [
        (0, 1, 1, 2**63 - 1)
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, vectors):
    assert run_top_k_search(spark, vectors, 3) == []
