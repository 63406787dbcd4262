"""Voronoi partitioning of a vector space: each item is assigned to the cell of its nearest pivot (centroid)."""

from dataclasses import dataclass

import numpy as np

from hireloom.functions.arrays import normalize_rows

_BOUND_TOLERANCE = 1e-6
# Quantiles that split a cell into bands, by cosine similarity to the pivot and by reach (norm plus offset).
_COSINE_QUANTILES = (0.04, 0.2, 0.55)
_REACH_QUANTILES = (0.5, 0.85)
_BANDS_PER_CELL = (len(_COSINE_QUANTILES) + 1) * (len(_REACH_QUANTILES) + 1)


def fit_pivots(sample: np.ndarray, max_pivots: int, iterations: int = 10) -> np.ndarray:
    """Fit up to ``max_pivots`` unit-length centroids to a sample using spherical k-means."""
    points = normalize_rows(
        np.array(list({vector.tobytes(): vector for vector in sample}.values()))
    )
    pivots = np.random.default_rng(0).permutation(points)[:max_pivots]
    for _ in range(iterations):
        assignments = nearest_pivot(points, pivots)
        sums = np.column_stack(
            [np.bincount(assignments, values, len(pivots)) for values in points.T]
        )
        pivots = np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), pivots)
    return pivots


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest pivot by cosine similarity."""
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate(
        [(chunk @ pivots.T).argmax(axis=1) for chunk in chunks]
    ).astype(np.int32)


class IndexLayout:
    """Pivots and band boundaries of the index, fitted to a sample of the items."""

    def __init__(self, vectors: np.ndarray, offsets: np.ndarray, cells: int):
        self.pivots = fit_pivots(vectors, cells)
        _, cosines, norms = self._measured(vectors)
        self._cosine_edges = np.quantile(cosines, _COSINE_QUANTILES)
        self._reach_edges = (
            np.quantile(norms + offsets, _REACH_QUANTILES) + _BOUND_TOLERANCE
        )

    def locate(self, vectors: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return each item's ``cell``, ``band``, ``length`` (norm) and components ``along`` and ``off`` its pivot."""
        cells, cosines, norms = self._measured(vectors)
        cosine_bins = self._cosine_edges.searchsorted(cosines)
        reach_bins = self._reach_edges.searchsorted(norms + offsets)
        bands = (
            cells * _BANDS_PER_CELL
            + cosine_bins * (len(_REACH_QUANTILES) + 1)
            + reach_bins
        )
        parallel = norms * cosines
        orthogonal = norms * np.sqrt(np.maximum(1 - cosines**2, 0))
        return {
            "cell": cells,
            "band": bands.astype(np.int32),
            "length": norms,
            "along": parallel,
            "off": orthogonal,
        }

    def _measured(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = nearest_pivot(vectors, self.pivots)
        return (
            cells,
            np.einsum("ij,ij->i", normalize_rows(vectors), self.pivots[cells]),
            np.linalg.norm(vectors, axis=1),
        )


@dataclass(frozen=True)
class Cells:
    """IDs, pivots and sizes of the non-empty cells."""

    numbers: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Return each cell's zero-based rank by distance from each query."""
        return self._nearest_first(vectors).argsort(axis=1)

    def nearest(
        self, vectors: np.ndarray, cells: int, min_items: int = 1
    ) -> np.ndarray:
        """Return a mask of each query's nearest ``cells``, extended until it covers at least ``min_items`` items."""
        order = self._nearest_first(vectors)
        items_before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        mask = np.empty(order.shape, bool)
        np.put_along_axis(
            mask,
            order,
            (np.arange(order.shape[1]) < cells) | (items_before < min_items),
            axis=1,
        )
        return mask

    def _nearest_first(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")


@dataclass(frozen=True)
class Bands:
    """IDs and cells of the non-empty bands, with min/max statistics of the values from ``IndexLayout.locate``."""

    pivots: np.ndarray
    numbers: np.ndarray
    cells: np.ndarray
    least_along: np.ndarray
    most_along: np.ndarray
    most_off: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def ceilings(self, vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an upper bound on item scores for each query and band, using the tighter of two bounds.

        Hyperplane bound: a cell lies entirely beyond the hyperplane bisecting its pivot and the query's nearest
        pivot, so only the query's projection onto that hyperplane can increase a score. Angular bound: an inner
        product is at most the product of the components parallel to the pivot plus that of the orthogonal norms.
        """
        dots = vectors @ self.pivots.T
        squared_norms = np.square(vectors).sum(axis=1, keepdims=True)
        nearest_ids, inverse = np.unique(dots.argmax(axis=1), return_inverse=True)
        pivot_distance = np.sqrt(
            np.maximum(2 - 2 * self.pivots[nearest_ids] @ self.pivots.T, 0)
            + _BOUND_TOLERANCE
        )[inverse]
        plane_distance = (dots.max(axis=1, keepdims=True) - dots) / pivot_distance
        in_plane, orthogonal = (
            np.sqrt(np.maximum(squared_norms - component**2, 0))[:, self.cells]
            for component in (plane_distance, dots)
        )
        parallel = dots[:, self.cells]
        angular_bound = (
            np.maximum(parallel * self.least_along, parallel * self.most_along)
            + orthogonal * self.most_off
        )
        return (
            np.minimum(in_plane * self.lengths, angular_bound)
            + self.offsets
            + offsets[:, None]
            + _BOUND_TOLERANCE
        )
