"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size. For each (block, shard) tile,
a task builds an inverted index, accumulates dense scores term by term, and selects each query's top k with a
partial sort. Only those rows are emitted and merged across shards.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.runtime import materialize_with_metrics

# Queries scored per pass over the postings; small enough to keep their scores in the CPU cache.
_QUERIES_PER_PASS = 32
_DENSE_POSTINGS_FRACTION = 0.25
_MATCH_COLUMNS = ["query_id", "id", "score"]
_INT64_INFO = np.iinfo(np.int64)


def quantize(
    vectors_df: DataFrame, id_col: str, vector_col: str, scale: float
) -> DataFrame:
    """Convert dense vectors to sparse rows (id, postings), with a posting (term, weight) per non-zero floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    postings = F.transform(
        vector_col,
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return vectors_df.filter(F.col(id_col).isNotNull() & is_finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.filter(postings, lambda posting: posting.weight != 0).alias("postings"),
    )


def _get_posting_field(table: pa.Table, field_name: str) -> np.ndarray:
    return pc.struct_field(pc.list_flatten(table["postings"]), field_name).to_numpy()


def _build_inverted_index(
    table: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the indices of the rows that contain it and their weights."""
    terms = _get_posting_field(table, "term")
    order = np.argsort(terms, kind="stable")
    row_indices = pc.list_parent_indices(table["postings"].combine_chunks()).to_numpy()[
        order
    ]
    weights = _get_posting_field(table, "weight")[order].astype(dtype)
    unique_terms, starts = np.unique(terms[order], return_index=True)
    spans = pairwise([*starts, len(terms)])
    return {
        term: (row_indices[start:stop], weights[start:stop])
        for term, (start, stop) in zip(unique_terms.tolist(), spans)
    }


def _densify_long_postings(index: dict, num_candidates: int) -> dict[int, np.ndarray]:
    """Convert long posting lists to zero-filled dense arrays, so that accumulation accesses contiguous memory."""
    dense_postings = {}
    for term, (row_indices, weights) in index.items():
        if len(row_indices) >= _DENSE_POSTINGS_FRACTION * num_candidates:
            dense_postings[term] = np.zeros(num_candidates, weights.dtype)
            dense_postings[term][row_indices] = weights
    return dense_postings


def _select_score_dtype(queries: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer type that fits any score in this tile packed together with a row index."""
    max_weights = [
        np.abs(_get_posting_field(table, "weight").astype(float)).max(initial=1)
        for table in (queries, shard)
    ]
    max_terms = max(1, pc.max(pc.list_value_length(queries["postings"])).as_py())
    bound = (math.prod(max_weights) * max_terms + 2) * shard.num_rows
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else object


def _accumulate_scores(
    queries: pa.Table,
    index: dict,
    dense_postings: dict,
    num_candidates: int,
    dtype: type,
) -> np.ndarray:
    """Compute the score matrix, with one row per query and one column per candidate."""
    scores = np.zeros((queries.num_rows, num_candidates), dtype)
    for term, (query_indices, query_weights) in _build_inverted_index(
        queries, dtype
    ).items():
        if term in dense_postings:
            dense_query_weights = np.zeros(queries.num_rows, dtype)
            dense_query_weights[query_indices] = query_weights
            scores += np.outer(dense_query_weights, dense_postings[term])
        elif term in index:
            candidate_indices, weights = index[term]
            scores[np.ix_(query_indices, candidate_indices)] += np.outer(
                query_weights, weights
            )
    return scores


def _top_k_in_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by([("id", "descending")])
    ids = shard["id"].to_numpy()
    shard_size = shard.num_rows
    dtype = _select_score_dtype(queries, shard)
    index = _build_inverted_index(shard, dtype)
    dense_postings = _densify_long_postings(index, shard_size)
    for start in range(0, queries.num_rows, _QUERIES_PER_PASS):
        batch = queries.slice(start, _QUERIES_PER_PASS)
        query_ids = batch["id"].to_numpy()
        # Pack score and row index into one sort key, so that np.partition also breaks ties by smaller id.
        keys = _accumulate_scores(
            batch, index, dense_postings, shard_size, dtype
        ) * shard_size + np.arange(shard_size, dtype=dtype)
        sentinel = keys.min() - 1
        if exclude_self:
            keys[query_ids[:, None] == ids] = sentinel
        top_keys = np.partition(keys, max(shard_size - k, 0), axis=1)[:, -k:]
        query_indices, positions = np.nonzero(top_keys > sentinel)
        match_keys = top_keys[query_indices, positions].astype(
            object if dtype is object else np.int64
        )
        scores = np.clip(
            match_keys // shard_size, _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        yield pa.record_batch(
            [
                query_ids[query_indices],
                ids[(match_keys % shard_size).astype(np.int64)],
                scores,
            ],
            _MATCH_COLUMNS,
        )


def _assign_partitions(
    df: DataFrame, postings_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Materialize rows and hash them into partitions of roughly the given size; also return the partition count."""
    materialized_df, metrics = materialize_with_metrics(
        df.select("id", "postings", F.monotonically_increasing_id().alias("tick")),
        postings=F.coalesce(F.sum(F.size("postings") + 1), F.lit(0)),
    )
    num_partitions = max(1, math.ceil(metrics["postings"] / postings_per_partition))
    return (
        materialized_df.select(
            "id",
            "postings",
            F.pmod(F.xxhash64("tick"), num_partitions).cast("int").alias(partition_col),
        ),
        num_partitions,
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_postings: int = 1 << 19,
    block_postings: int = 1 << 18,
) -> DataFrame:
    """Return the top ``k`` candidates per query as (query_id, rank, id, score), breaking ties by smaller id.

    Both inputs are sparse rows as produced by ``quantize``; other columns are ignored. Every candidate is scored,
    so one that shares no term with a query scores 0 and may be returned. With ``exclude_self``, candidates with the
    query's id are excluded. Duplicate candidate rows are ranked separately, while queries are deduplicated by id.
    Scores are exact, and are clipped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, num_blocks = _assign_partitions(
        queries.groupBy("id").agg(F.max("postings").alias("postings")),
        block_postings,
        "block",
    )
    candidates, num_shards = _assign_partitions(candidates, shard_postings, "shard")
    # Tiles are small but compute-heavy, so set an explicit partition count to stop AQE from coalescing them.
    num_tasks = min(
        2 * num_blocks * num_shards,
        64 * queries.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_tile(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = (
            _top_k_in_shard(block, shard, k, exclude_self)
            if block.num_rows and shard.num_rows
            else []
        )
        return pa.Table.from_batches(
            batches, pa.schema(dict.fromkeys(_MATCH_COLUMNS, pa.int64()))
        )

    tiles = group_by_tile(queries, "shard", num_shards).cogroup(
        group_by_tile(candidates, "block", num_blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        tiles.applyInArrow(search_tile, "query_id long, id long, score long")
        .select("query_id", rank.alias("rank"), "id", "score")
        .filter(F.col("rank") <= k)
    )
