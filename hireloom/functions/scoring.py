"""Matrix routines that reduce one tile's scores to what a job keeps of them.

A query and an item score the inner product of their vectors plus both offsets. Scores are compared by
*level*, their value in whole millionths, so that floating-point noise does not decide an order.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hireloom.functions.arrays import unit_rows
from hireloom.functions.cells import nearest_pivot, spread_pivots

LEVELS_PER_UNIT = 1e6

# A block of scores of this shape stays in the processor's cache.
_BLOCK_QUERIES = 1024
_BLOCK_ITEMS = 256
# A tile is clustered as finely as leaves each cluster this many items, and this many queries to pay for it.
_CLUSTER_ITEMS = 768
_CLUSTER_QUERIES = 32
_CLUSTER_SAMPLE = 32
_NOISE = 1e-12
# Vectors several times as long as this are screened in so many directions first, found from a sample of the items.
_SKETCH_WIDTH = 96
_SKETCH_SAMPLE = 512


class Points(NamedTuple):
    """The queries or the items of a tile."""

    vectors: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Points":
        """The points at the given positions."""
        return Points(self.vectors[rows], self.offsets[rows])


class Pairs(NamedTuple):
    """Query rows, item rows and their scores."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray

    def take(self, chosen: np.ndarray) -> "Pairs":
        """The pairs picked by a mask or by positions."""
        return Pairs(*(column[chosen] for column in self))

    def places(self) -> np.ndarray:
        """Each pair's place, from 0, among those of its query. The pairs must be sorted by query."""
        return _places(self.queries)

    def at_place(self, place: int) -> "Pairs":
        """The pair at one place of each query that has so many."""
        return self.take(self.places() == place)


class Block(NamedTuple):
    """The matrix of scores between some query rows and some item rows."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray

    def pairs(self, chosen: np.ndarray) -> Pairs:
        """The pairs picked by a mask over ``scores``."""
        rows, columns = np.divmod(np.flatnonzero(chosen), chosen.shape[1])
        return Pairs(
            self.queries[rows], self.items[columns], self.scores[rows, columns]
        )


def level(scores: np.ndarray | float) -> np.ndarray:
    """Scores in whole millionths."""
    return np.rint(scores * LEVELS_PER_UNIT)


def level_start(scores: np.ndarray | float) -> np.ndarray:
    """A bound just under every score of the same level."""
    return (level(scores) - 0.5) / LEVELS_PER_UNIT - _NOISE


def _places(groups: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, among the equal elements of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _matrices(queries: Points, items: Points) -> tuple[np.ndarray, np.ndarray]:
    """Matrices whose plain inner products are the scores: two more dimensions carry the offsets."""
    return (
        np.column_stack([*queries, np.ones(len(queries.offsets))]),
        np.column_stack([items.vectors, np.ones(len(items.offsets)), items.offsets]),
    )


def _neighbourhoods(
    queries: Points, items: Points
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query rows and item rows that between them cover every pair once, likely matches first.

    The items are clustered, and each query meets its own cluster before any other.
    """
    clusters = min(
        len(items.offsets) // _CLUSTER_ITEMS, len(queries.offsets) // _CLUSTER_QUERIES
    )
    if clusters < 2:
        yield np.arange(len(queries.offsets)), np.arange(len(items.offsets))
        return
    pivots = spread_pivots(
        items.vectors[:: len(items.offsets) // (clusters * _CLUSTER_SAMPLE)], clusters
    )
    homes = nearest_pivot(queries.vectors, pivots)
    cluster_of = nearest_pivot(items.vectors, pivots)
    for at_home in (True, False):
        for cluster in np.unique(cluster_of):
            yield np.flatnonzero((homes == cluster) == at_home), np.flatnonzero(
                cluster_of == cluster
            )


def _rings(
    queries: Points, items: Points
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each neighbourhood's queries, a ring of items around its mean direction, and the queries' ceilings there.

    An inner product is at most that of the parts along the direction plus that of the lengths off it.
    """
    query_squares, item_squares = (
        np.einsum("ij,ij->i", side.vectors, side.vectors) for side in (queries, items)
    )
    for rows, members in _neighbourhoods(queries, items):
        vectors = items.vectors[members]
        axis = unit_rows(vectors.sum(axis=0, keepdims=True))[0]
        query_along = (queries.vectors @ axis)[rows]
        item_along = vectors @ axis
        query_off = np.sqrt(np.maximum(query_squares[rows] - query_along**2, 0))
        item_off = np.sqrt(np.maximum(item_squares[members] - item_along**2, 0))
        for ring in np.array_split(
            np.argsort(-item_along), math.ceil(len(members) / _BLOCK_ITEMS)
        ):
            along = np.maximum(
                query_along * item_along[ring[0]], query_along * item_along[ring[-1]]
            )
            offsets = queries.offsets[rows] + items.offsets[members[ring]].max()
            yield rows, members[ring], along + query_off * item_off[
                ring
            ].max() + offsets


def _sketches(queries: Points, items: Points) -> tuple[Points, Points]:
    """Short vectors that score no lower than the given ones.

    They hold the parts along the items' main directions, and then the length of what is left.
    """
    sample = items.vectors[:: len(items.offsets) // _SKETCH_SAMPLE + 1]
    directions = np.linalg.qr(
        sample.T @ np.random.default_rng(0).normal(size=(len(sample), _SKETCH_WIDTH))
    ).Q

    def sketch(side: Points) -> Points:
        along = side.vectors @ directions
        rest = np.einsum("ij,ij->i", side.vectors, side.vectors) - np.einsum(
            "ij,ij->i", along, along
        )
        return Points(
            np.column_stack([along, np.sqrt(np.maximum(rest, 0))]), side.offsets
        )

    return sketch(queries), sketch(items)


def blocks_reaching(
    queries: Points, items: Points, bars: np.ndarray
) -> Iterator[Block]:
    """Blocks of exact scores that between them hold every pair reaching its query's bar.

    Other pairs are ruled out by the ceilings of the rings, by the sketches of long vectors, or else in single
    precision, which is twice as fast. The caller may raise ``bars`` between blocks.
    """
    left, right = _matrices(queries, items)
    screens = [(left.astype(np.float32), right.astype(np.float32))]
    left_lengths, right_lengths = (np.linalg.norm(side, axis=1) for side in screens[0])
    error = (
        left_lengths
        * right_lengths.max()
        * np.float64(left.shape[1] + 2)
        * np.finfo(np.float32).eps
    )
    if items.vectors.shape[1] > 3 * _SKETCH_WIDTH:
        queries, items = _sketches(queries, items)
        screens.insert(
            0, tuple(side.astype(np.float32) for side in _matrices(queries, items))
        )
    for asking, ring, ceilings in _rings(queries, items):
        hopeful = asking[ceilings + error[asking] >= bars[asking]]
        for start in range(0, len(hopeful), _BLOCK_QUERIES):
            rows = hopeful[start : start + _BLOCK_QUERIES]
            for rough_left, rough_right in screens:
                rows = rows[
                    (rough_right[ring] @ rough_left[rows].T).max(axis=0) + error[rows]
                    >= bars[rows]
                ]
            if len(rows):
                yield Block(rows, ring, left[rows] @ right[ring].T)


def best_pairs(
    queries: Points, items: Points, floors: np.ndarray, k: int, ranks: np.ndarray
) -> Pairs:
    """Each query's ``k`` best items that reach its floor, best first; of equals the lower rank wins.

    Item rows of equal rank are versions of one item, which counts once with its best score. Different
    texts can share a vector, so equal queries are answered once and only ``k`` of equal items compete.
    """
    asked, answer_of = _equal_rows(*queries, floors)
    alike = _equal_rows(*items)[1]
    offered = np.unique(alike * (ranks.max() + 1) + ranks, return_index=True)[1]
    offered = offered[_places(alike[offered]) < k]
    best = _search(
        queries.take(asked), items.take(offered), floors[asked], k, ranks[offered]
    )

    rows = np.repeat(
        np.arange(len(floors)),
        np.bincount(best.queries, minlength=len(asked))[answer_of],
    )
    answers = best.take(np.searchsorted(best.queries, answer_of)[rows] + _places(rows))
    return Pairs(rows, offered[answers.items], answers.scores)


def _equal_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row number per group of equal rows, and each row's group."""
    rows = np.column_stack(columns)
    return np.unique(
        rows.ravel().view(f"V{rows[0].nbytes}"), return_index=True, return_inverse=True
    )[1:]


def _search(
    queries: Points, items: Points, floors: np.ndarray, k: int, ranks: np.ndarray
) -> Pairs:
    """Gather the pairs that reach their query's bar, raising the bars as the lists fill."""
    is_first_version = np.zeros(len(ranks), bool)
    is_first_version[np.unique(ranks, return_index=True)[1]] = True
    bars = level_start(floors)
    found = [Pairs(np.empty(0, int), np.empty(0, int), np.empty(0))]
    unsorted = 0
    for block in blocks_reaching(queries, items, bars):
        passing = block.scores >= bars[block.queries, None]
        distinct = is_first_version[block.items]
        if (
            np.count_nonzero(passing) > 2 * k * len(block.queries)
            and np.count_nonzero(distinct) >= k
        ):
            kth = np.partition(block.scores[:, distinct], -k, axis=1)[:, -k]
            bars[block.queries] = np.maximum(bars[block.queries], level_start(kth))
            passing = block.scores >= bars[block.queries, None]
        found.append(block.pairs(passing))
        unsorted += len(found[-1].scores)
        if unsorted > k * len(floors):
            found, unsorted = [keep_best(found, k, ranks)], 0
            last = found[0].at_place(k - 1)
            bars[last.queries] = level_start(last.scores)
    return keep_best(found, k, ranks)


def keep_best(found: list[Pairs], k: int, ranks: np.ndarray) -> Pairs:
    """Of the pairs found, each query's ``k`` best distinct items, in order."""
    pairs = Pairs(*map(np.concatenate, zip(*found)))
    identity = pairs.queries * (ranks.max() + 1) + ranks[pairs.items]
    order = np.lexsort((-pairs.scores, identity))
    pairs = pairs.take(order[np.diff(identity[order], prepend=-1) != 0])
    pairs = pairs.take(np.lexsort((-level(pairs.scores), pairs.queries)))
    return pairs.take(pairs.places() < k)


def bucket_counts(
    queries: Points,
    query_copies: np.ndarray,
    items: Points,
    item_copies: np.ndarray,
    per_unit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The score buckets of width 1 / ``per_unit`` that occur, and their numbers of pairs, copies included.

    Blocks whose rows all have the same number of copies count faster, so pass rows sorted by it.
    """
    left, right = _matrices(queries, items)
    shift = (
        int(
            np.linalg.norm(left, axis=1).max()
            * np.linalg.norm(right, axis=1).max()
            * per_unit
        )
        + 2
    )
    # The offset also adds the half level of rounding and lifts scores above zero, where truncation is the floor.
    left[:, -2] += shift / per_unit + 0.5 / LEVELS_PER_UNIT
    left *= per_unit
    counts = np.zeros(2 * shift + 1, np.int64)
    for first in range(0, len(left), _BLOCK_QUERIES):
        band = slice(first, first + _BLOCK_QUERIES)
        for start in range(0, len(right), _BLOCK_ITEMS):
            run = slice(start, start + _BLOCK_ITEMS)
            buckets = (left[band] @ right[run].T).astype(np.intp).ravel()
            if np.ptp(query_copies[band]) or np.ptp(item_copies[run]):
                np.add.at(
                    counts,
                    buckets,
                    np.outer(query_copies[band], item_copies[run]).ravel(),
                )
            else:
                counts += (
                    np.bincount(buckets, minlength=len(counts))
                    * query_copies[first]
                    * item_copies[start]
                )
    occurring = np.flatnonzero(counts)
    return occurring - shift, counts[occurring]
