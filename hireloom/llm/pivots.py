"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot-based filtering.

The pivot table stores each fingerprint's distances to a fixed set of reference fingerprints (pivots). By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own distance.
Pairs whose largest difference exceeds the radius are pruned, and the remaining candidates are verified exactly.

Pivot distances also provide the blocking keys. Half of the pivots form a "ladder", in which each has two more bits
set than the previous one. Flipping one bit of a fingerprint changes exactly one step (the delta between consecutive
ladder distances). If the steps are split into radius + 1 groups, then by the pigeonhole principle two fingerprints
within the radius agree on every step of at least one group. Each group's values are hashed to a cell ID, and
oversized cells are subdivided recursively on the remaining steps.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import broadcast_if_small, materialize

_LADDER_PIVOTS = np.array(
    [(1 << num_bits) - 1 for num_bits in range(0, 65, 2)], np.uint64
)
_RANDOM_PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 31, np.uint64)
PIVOTS = np.concatenate([_RANDOM_PIVOTS, _LADDER_PIVOTS])
# The first pivots are compared for a whole block of rows at once; about 1 pair in 500 passes this prefilter.
_DENSE_PIVOTS = 12
_BLOCK_ROWS = 64


def _union_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (left, right) pair with vectorized union-find and return the updated labels."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def label_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return a connected component label per fingerprint, where edges join pairs within Hamming distance ``radius``."""
    order = np.argsort(np.bitwise_count(fingerprints ^ PIVOTS[0]))
    fingerprints = fingerprints[order]
    distances = np.bitwise_count(fingerprints ^ PIVOTS[:, None]).view(np.int8)
    dense_dists = distances[:_DENSE_PIVOTS]
    remaining_dists = distances[_DENSE_PIVOTS:].T.copy()
    window_ends = np.searchsorted(
        distances[0], distances[0].astype(np.int64) + radius, side="right"
    )
    labels = np.arange(len(order))
    for start in range(0, len(order), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        window = slice(start, window_ends[block][-1])
        lower_bounds = np.abs(
            dense_dists[:, block, None] - dense_dists[:, None, window]
        ).max(axis=0)
        pairs = (
            np.stack(
                np.divmod(np.flatnonzero(lower_bounds <= radius), lower_bounds.shape[1])
            )
            + start
        )
        pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(remaining_dists[pairs[0]] - remaining_dists[pairs[1]]).max(axis=1)
            <= radius,
        ]
        pairs = pairs[
            :,
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]]) <= radius,
        ]
        labels = _union_groups(labels, *pairs)
    return labels[np.argsort(order)]


def _with_ladder_distances(rows: DataFrame) -> DataFrame:
    distance_exprs = [
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in _LADDER_PIVOTS.view(np.int64)
    ]
    steps_sql = ", ".join(
        f"tinyint({upper} - {lower})"
        for lower, upper in zip(distance_exprs, distance_exprs[1:])
    )
    return rows.selectExpr(
        "fingerprint",
        "0L AS cell",
        "double('inf') AS size",
        f"array({steps_sql}) AS steps",
    )


def _subdivide_cells(rows: DataFrame, num_groups: int) -> DataFrame:
    """Explode each row into one row per step group, with that group's cell ID and the remaining steps."""
    cells_sql = f"""inline(transform(sequence(0, {num_groups - 1}), g -> struct(
        xxhash64(cell, g, filter(steps, (step, i) -> i % {num_groups} = g)) AS cell,
        filter(steps, (step, i) -> i % {num_groups} != g) AS steps)))"""
    return rows.selectExpr("fingerprint", "size AS parent_size", cells_sql)


def _partition_into_cells(
    rows: DataFrame, radius: int, cell_rows: int, max_divisions: int
) -> DataFrame:
    """Assign rows to cells, with the number of ``parts`` each cell must be split into."""
    rows = _with_ladder_distances(rows)
    leaf_dfs = []
    size = F.col("size")
    for level in range(1, max_divisions + 1):
        rows = _subdivide_cells(rows, radius + 1)
        cell_sizes_df = rows.groupBy("cell").agg(F.count("*").alias("size"))
        oversized_df = broadcast_if_small(cell_sizes_df.filter(size > cell_rows))
        rows = skew_aware_join(rows, oversized_df, ["cell"], "left").fillna({"size": 1})
        if level == max_divisions or oversized_df.isEmpty():
            break
        # Stop subdividing dense clusters, where the child cells hold more candidate pairs in total than their parent.
        should_subdivide = (size > cell_rows) & (
            size * (radius + 1) ** 0.5 < F.col("parent_size")
        )
        leaf_dfs.append(rows.filter(~should_subdivide))
        rows = materialize(rows.filter(should_subdivide))
    num_parts = F.ceil(size / cell_rows).alias("parts")
    return reduce(DataFrame.unionByName, leaf_dfs, rows).select(
        "fingerprint", "cell", num_parts
    )


def find_spanning_edges(
    rows: DataFrame, radius: int, cell_rows: int = 4096, max_divisions: int = 4
) -> DataFrame:
    """Return (left, right) edges with the same connectivity as all distinct ``fingerprint`` pairs within ``radius``.

    A cell larger than ``cell_rows`` that has stopped shrinking or reached ``max_divisions`` is split into parts, and
    each pair of parts is compared in its own tile. Neither setting affects the connected components. A tile emits at
    most one edge per row, so a dense cluster does not produce a quadratic number of rows.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        fingerprints = tile["fingerprint"].to_numpy()
        labels = label_components(fingerprints.view(np.uint64), radius)
        component_min = np.full(len(fingerprints), fingerprints.max())
        np.minimum.at(component_min, labels, fingerprints)
        is_non_root = component_min[labels] != fingerprints
        return pa.table(
            {
                "left": fingerprints[is_non_root],
                "right": component_min[labels][is_non_root],
            }
        )

    row_part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_part = F.col("other")
    tiles_df = (
        _partition_into_cells(rows, radius, cell_rows, max_divisions)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "fingerprint",
            F.xxhash64(
                "cell", F.least(row_part, other_part), F.greatest(row_part, other_part)
            ).alias("tile"),
        )
    )
    return tiles_df.groupBy("tile").applyInArrow(
        find_tile_edges, "left long, right long"
    )
