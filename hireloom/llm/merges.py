"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a piece's tree packs the rank of the pair starting at position i (high bits) with i itself (low bits), and
each internal node holds the minimum of its children. The root therefore identifies the leftmost lowest-ranked pair.
Each merge updates three leaves, so a piece of n symbols takes O(n log n) time.
"""

from itertools import pairwise

import numpy as np

_POSITIONS = 1 << 32
_NO_RANK = 1 << 28
_NO_MERGE = _NO_RANK * _POSITIONS
# Sentinel that replaces merged symbols and pads both ends of a piece. It never matches a merge rule.
_GAP = -1
# Minimum number of pieces for which vectorization is worth the overhead.
_PIECES_PER_ARRAY = 24


class MergeTable:
    """BPE merge rules, built from a matrix of (left, right, merged) symbol rows ordered by rank."""

    def __init__(self, rules: np.ndarray):
        self._merged = rules[:, 2]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules.tolist())
        }
        ranks = np.fromiter(self._ranks.values(), np.int64)
        keys = rules[ranks, 0] * _POSITIONS + rules[ranks, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], _NO_MERGE)
        self._key_ranks = np.append(ranks[order], _NO_RANK)

    def merge_pieces(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated pieces. Merged symbols keep their start position; vacated positions hold -1."""
        merged = symbols.astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            if len(piece_indices) < _PIECES_PER_ARRAY:
                for span in map(
                    slice,
                    starts[piece_indices],
                    starts[piece_indices] + lengths[piece_indices],
                ):
                    merged[span] = self._merge_one(merged[span].tolist())
            else:
                columns = np.arange(1 << height)
                mask = columns < lengths[piece_indices, None]
                positions = (starts[piece_indices, None] + columns)[mask]
                rows = np.full(mask.shape, _GAP)
                rows[mask] = merged[positions]
                merged[positions] = self._merge_rows(rows, height)[mask]
        return merged

    def _merge_one(self, symbols: list[int]) -> list[int]:
        size, symbols = len(symbols), [*symbols, _GAP]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        tree = [_NO_MERGE] * (2 * size)

        def update(position: int, pair: tuple[int, int] | None) -> None:
            node = size + position
            min_value = self._ranks.get(pair, _NO_RANK) * _POSITIONS + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        for position, pair in enumerate(pairwise(symbols)):
            update(position, pair)
        while tree[1] < _NO_MERGE:
            rank, left = divmod(tree[1], _POSITIONS)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged.item(rank), _GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update(right, None)
            update(left, (symbols[left], symbols[next_pos[left]]))
            if left:
                update(prev_pos[left], (symbols[prev_pos[left]], symbols[left]))
        return symbols[:-1]

    def _merge_rows(self, rows: np.ndarray, height: int) -> np.ndarray:
        """Vectorized ``_merge_one``. All trees share one heap-ordered array, with row r's root at len(rows) + r."""
        symbols, size = rows.ravel(), rows.size
        prev_pos, next_pos = (np.roll(np.arange(size), shift) for shift in (1, -1))
        tree = np.empty(2 * size, np.int64)

        def compute_leaves(positions: np.ndarray) -> np.ndarray:
            keys = symbols[positions] * _POSITIONS + symbols[next_pos[positions]]
            indices = np.searchsorted(self._keys, keys)
            return (
                np.where(
                    self._keys[indices] == keys, self._key_ranks[indices], _NO_RANK
                )
                * _POSITIONS
                + positions
            )

        tree[size:] = compute_leaves(np.arange(size))
        for level in range(height):
            children = tree[size >> level : 2 * size >> level]
            tree[size >> level + 1 : size >> level] = np.minimum(
                children[::2], children[1::2]
            )
        roots = np.arange(len(rows), 2 * len(rows))
        while len(roots := roots[tree[roots] < _NO_MERGE]):
            ranks, left = np.divmod(tree[roots], _POSITIONS)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[ranks], _GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
            tree[size + changed], tree[size + right] = (
                compute_leaves(changed),
                _NO_MERGE,
            )
            nodes = size + np.concatenate([changed, right])
            for _ in range(height):
                tree[nodes >> 1] = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
        return rows
