"""Tests for tiling and vector search against brute-force scoring."""

import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.functions.arrays import to_vectors
from hireloom.functions.cells import Bands, IndexLayout
from hireloom.functions.scoring import Points, find_top_k_pairs, count_score_buckets
from hireloom.operators.search import SearchTuning, VectorIndex
from hireloom.operators.sweep import BlockSizes, _serialize_table
from hireloom.operators.tiles import TileLimits, materialize_salted, tile_by_cell
from tests.support import assert_rows_equal, rows, get_shuffled_columns

SMALL_TILES = TileLimits(40, 120)
TUNINGS = {
    "one tile": SearchTuning(),
    "many tiles": SearchTuning(sides=SMALL_TILES),
    "pruned": SearchTuning(always_prune=True, sides=SMALL_TILES),
    "tried on a sample": SearchTuning(
        prune_from_pairs=0, pairs_per_visit=0, sides=SMALL_TILES
    ),
}


def make_clustered_points(seed, count, spread=0.15):
    """Generate clustered points with varying norms and offsets; a third are duplicates and some are zero vectors."""
    rng = np.random.default_rng(seed)
    vectors = np.eye(8)[rng.integers(8, size=count)] + rng.normal(0, spread, (count, 8))
    offsets = rng.uniform(-0.05, 0.05, count)
    vectors[::3], offsets[::3] = vectors[0], offsets[0]
    vectors[5::17] = 0
    return Points(vectors, offsets)


def compute_score_matrix(queries, items):
    return queries.vectors @ items.vectors.T + queries.offsets[:, None] + items.offsets


def brute_force_top_k(queries, items, ids, k):
    for query_id, scores in enumerate(compute_score_matrix(queries, items)):
        max_scores = np.full(ids.max() + 1, -np.inf)
        np.maximum.at(max_scores, ids, scores)
        top_ids = np.argsort(-np.rint(max_scores * 1e6), kind="stable")[
            : min(k, len(set(ids)))
        ]
        yield from (
            (query_id, rank, int(item_id), float(max_scores[item_id]))
            for rank, item_id in enumerate(top_ids, 1)
        )


def make_points_df(spark, points, id_col, ids):
    columns = {
        id_col: ids,
        "vector": to_vectors(points.vectors),
        "unit": [False] * len(ids),
        "offset": points.offsets,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_queries_df(spark, points):
    return materialize_salted(
        make_points_df(spark, points, "query", np.arange(len(points.offsets)))
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    queries=st.integers(1, 150),
    items=st.sampled_from([1, 7, 300, 4000]),
    k=st.integers(1, 12),
    versions=st.sampled_from([1, 3, 500]),
    spread=st.sampled_from([0, 1e-7, 0.15, 3]),
)
def test_find_top_k_pairs_matches_brute_force(
    seed, queries, items, k, versions, spread
):
    query_points = make_clustered_points(seed, queries, spread)
    item_points = make_clustered_points(seed + 1, items, spread)
    ids = np.arange(items) // versions
    top_pairs = find_top_k_pairs(
        query_points, item_points, np.full(queries, -np.inf), k, ids
    )
    actual = list(
        zip(
            top_pairs.queries,
            top_pairs.places() + 1,
            ids[top_pairs.items],
            top_pairs.scores,
        )
    )
    assert_rows_equal(
        actual, list(brute_force_top_k(query_points, item_points, ids, k)), ordered=True
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    wanted=st.integers(1, 30),
    spread=st.sampled_from([0, 1e-7, 0.15, 3]),
)
def test_scores_never_exceed_band_upper_bound(seed, wanted, spread):
    queries = make_clustered_points(seed, 50, spread)
    items = make_clustered_points(seed + 1, 400, spread)
    layout = IndexLayout(*items.take(np.arange(100)), wanted)
    assignments = pa.table(layout.locate(*items) | {"offset": items.offsets})
    aggregations = [
        ("along", "min"),
        *((name, "max") for name in ("along", "off", "length", "offset")),
    ]
    band_stats = (
        assignments.group_by(["band", "cell"]).aggregate(aggregations).sort_by("band")
    )
    bands = Bands(layout.pivots, *map(np.asarray, band_stats.columns))
    upper_bounds = bands.ceilings(*queries)[
        :, bands.numbers.searchsorted(assignments["band"])
    ]
    assert (compute_score_matrix(queries, items) <= upper_bounds).all()


def test_bucket_counts_are_weighted_by_duplicate_counts():
    queries = make_clustered_points(0, 1100)
    items = make_clustered_points(1, 600)
    query_counts = np.where(np.arange(1100) < 1050, 2, 10**6)
    item_counts = np.where(np.arange(600) < 300, 1, 10**6 + 1)
    expected = Counter()
    for score, pair_count in zip(
        compute_score_matrix(queries, items).ravel(),
        np.outer(query_counts, item_counts).ravel().tolist(),
    ):
        expected[round(score * 1e6) // 50_000] += pair_count
    assert (
        dict(zip(*count_score_buckets(queries, query_counts, items, item_counts, 20)))
        == expected
    )


def test_skewed_cell_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    left_df, right_df = (
        materialize_salted(
            spark.range(900).selectExpr(
                f"id AS {name}", "IF(id % 3 = 0, -1, id % 50) AS cell"
            )
        ).frame
        for name in ("a", "b")
    )
    tiles = tile_by_cell(left_df, right_df, TileLimits(30, 30))
    expected_pairs = rows(left_df.drop("salt").join(right_df, "cell"), "a", "b")
    assert sorted(rows(tiles.join(), "a", "b")) == sorted(expected_pairs)
    tile_sizes = rows(
        tiles.apply(
            lambda a, b: [pa.table({"a": [len(a)], "b": [len(b)]})], "a long, b long"
        )
    )
    assert sum(a * b for a, b in tile_sizes) == len(expected_pairs)
    assert max(map(max, tile_sizes)) < 60


@pytest.mark.parametrize("versions", [1, 4])
@pytest.mark.parametrize("tuning", TUNINGS)
def test_top_k_matches_brute_force_for_every_strategy(spark, tuning, versions):
    queries = make_clustered_points(2, 130)
    items = make_clustered_points(3, 1500)
    ids = np.arange(1500) // versions
    index = VectorIndex(
        make_points_df(spark, items, "id", ids),
        ["id"],
        versioned=versions > 1,
        tuning=TUNINGS[tuning],
    )
    result_df = index.top_k(make_queries_df(spark, queries), 10)
    assert_rows_equal(
        rows(result_df, "query", "rank", "id", "score"),
        brute_force_top_k(queries, items, ids, 10),
    )


def project_to_high_dim(points, seed, noise):
    """Project points into 400 dimensions, adding noise in all dimensions to every second point."""
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(400, 8))).Q
    vectors = points.vectors @ basis.T
    vectors[1::2] += np.random.default_rng(seed).normal(0, noise, vectors[1::2].shape)
    return Points(vectors, points.offsets)


@pytest.mark.parametrize(("versions", "noise"), [(1, 0), (4, 0.05)])
def test_high_dim_top_k_is_exact_without_shuffling_vectors(spark, versions, noise):
    queries = project_to_high_dim(make_clustered_points(2, 130), 0, noise)
    items = project_to_high_dim(make_clustered_points(3, 1500), 1, noise)
    ids = np.arange(1500) // versions
    tuning = SearchTuning(step=BlockSizes(50, 90))
    index = VectorIndex(
        make_points_df(spark, items, "id", ids),
        ["id"],
        versioned=versions > 1,
        tuning=tuning,
    )
    result_df = index.top_k(make_queries_df(spark, queries), 10)
    assert not [
        name
        for name in get_shuffled_columns(result_df)
        if name.endswith(("vector", "band", "block"))
    ]
    assert_rows_equal(
        rows(result_df, "query", "rank", "id", "score"),
        brute_force_top_k(queries, items, ids, 10),
    )


def test_vectors_are_not_replicated_when_both_sides_exceed_tile_limits(spark):
    index = VectorIndex(
        make_points_df(spark, make_clustered_points(3, 500), "id", np.arange(500)),
        ["id"],
        tuning=TUNINGS["many tiles"],
    )
    result_df = index.top_k(make_queries_df(spark, make_clustered_points(2, 300)), 10)
    assert not [
        name
        for name in get_shuffled_columns(result_df)
        if name.endswith(("vector", "band", "block"))
    ]


def test_high_dim_top_k_is_empty_without_queries(spark):
    items = project_to_high_dim(make_clustered_points(3, 20), 1, 0)
    empty_queries = materialize_salted(
        make_points_df(spark, items, "query", np.arange(20)).filter("query < 0")
    )
    assert (
        rows(
            VectorIndex(
                make_points_df(spark, items, "id", np.arange(20)), ["id"]
            ).top_k(empty_queries, 10)
        )
        == []
    )


@pytest.mark.parametrize(("versions", "always_prune"), [(1, False), (4, True)])
def test_top_k_matches_brute_force_with_multiple_blocks_per_tile(
    spark, versions, always_prune
):
    queries = make_clustered_points(2, 110)
    items = make_clustered_points(3, 1500)
    ids = np.arange(1500) // versions
    tuning = SearchTuning(
        always_prune=always_prune, sides=SMALL_TILES, step=BlockSizes(25, 7)
    )
    index = VectorIndex(
        make_points_df(spark, items, "id", ids),
        ["id"],
        versioned=versions > 1,
        tuning=tuning,
    )
    result_df = index.top_k(make_queries_df(spark, queries), 10)
    assert_rows_equal(
        rows(result_df, "query", "rank", "id", "score"),
        brute_force_top_k(queries, items, ids, 10),
    )


def test_peak_memory_does_not_scale_with_tile_size(spark):
    queries_df, items_df = (
        make_points_df(spark, make_clustered_points(0, 32_768), name, np.arange(32_768))
        for name in ("query", "id")
    )
    stub_tiles = SimpleNamespace(
        left=queries_df, right=items_df, apply=lambda kernel, _: kernel
    )
    kernel = VectorIndex(items_df, ["id"])._best_per_tile(stub_tiles, 10)
    arrow_tables = (queries_df.toArrow(), items_df.toArrow())

    def measure_peak_memory(num_rows):
        tracemalloc.start()
        try:
            assert (
                sum(
                    map(
                        len,
                        kernel(*(table.slice(0, num_rows) for table in arrow_tables)),
                    )
                )
                == 10 * num_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(32_768) < 1.3 * measure_peak_memory(16_384)


def test_serialize_table_does_not_leak_arrow_memory():
    block = pa.table({"id": np.arange(100_000)})
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(20):
        _serialize_table(block)
    assert pa.total_allocated_bytes() - baseline_bytes < block.nbytes


def test_cells_below_score_threshold_are_pruned(spark):
    queries = make_clustered_points(4, 100, 0.05)
    items = make_clustered_points(5, 9000, 0.05)
    index = VectorIndex(
        make_points_df(spark, items, "id", np.arange(9000)),
        ["id"],
        tuning=SearchTuning(0, 0),
    )
    candidate_pairs = set(
        rows(
            index.tiles_reaching(make_queries_df(spark, queries), 1.0).join(),
            "query",
            "id",
        )
    )
    expected_pairs = set(zip(*np.nonzero(compute_score_matrix(queries, items) >= 1.0)))
    assert expected_pairs and expected_pairs <= candidate_pairs
    assert len(candidate_pairs) < 100 * 9000 / 3


@pytest.mark.parametrize(("spread", "pruned"), [(0.05, True), (30, False)])
def test_pruning_is_used_only_when_it_reduces_cost(spark, spread, pruned):
    items_df = make_points_df(
        spark, make_clustered_points(5, 9000, spread), "id", np.arange(9000)
    )
    index = VectorIndex(
        items_df, ["id"], tuning=SearchTuning(prune_from_pairs=0, pairs_per_visit=100)
    )
    assert (
        index.tiles_reaching(
            make_queries_df(spark, make_clustered_points(4, 100, spread)), 1.0
        ).pairs
        < 100 * 9000
    ) == pruned


def test_approximate_search_returns_all_items_when_fewer_than_k(spark):
    queries = make_clustered_points(6, 20)
    items = make_clustered_points(7, 7)
    index = VectorIndex(make_points_df(spark, items, "id", np.arange(7)), ["id"])
    result_df = index.top_k_nearby(make_queries_df(spark, queries), 10, recall=0.1)
    assert_rows_equal(
        rows(result_df, "query", "rank", "id", "score"),
        brute_force_top_k(queries, items, np.arange(7), 10),
    )
