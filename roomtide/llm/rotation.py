"""Exact nearest-centroid search for integer points, pruned with distance lower bounds.

A PCA rotation preserves distances and concentrates most of the variance in the leading coordinates. By the triangle
inequality, the remaining coordinates contribute at least the squared difference of their norms. A low-dimensional
sketch therefore gives a lower bound, and centroids whose bound exceeds a known exact distance are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roomtide.llm.wide_integers import to_integer_array

# Safety margin relative to the squared norms behind a bound, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-5
_MAX_UNEXPLAINED_VARIANCE = 0.1
_MAX_VALUES_PER_BLOCK = 1 << 20
# A point within _SHORT_NORM is closer to any centroid within _SHORT_NORM than to one beyond _RIVAL_NORM, and its
# squared distance to any centroid within _RIVAL_NORM is below 2^63.
_SHORT_NORM, _RIVAL_NORM = 7e8, 2.2e9


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation. `axes` has one column per principal axis, in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, leading: int | None = None
    ) -> "Rotation":
        """Fit a rotation from `moments`, the sum of each point's outer product with itself after appending a 1.

        By default, `leading` is the number of axes needed to explain 90% of the variance.
        """
        means = moments / max(moments[-1, -1], 1)
        mean = means[-1, :-1]
        variances, axes = np.linalg.eigh(means[:-1, :-1] - np.outer(mean, mean))
        if leading is None:
            leading = int(
                (
                    np.cumsum(variances) > _MAX_UNEXPLAINED_VARIANCE * variances.sum()
                ).sum()
            )
        return cls(mean, np.ascontiguousarray(axes[:, ::-1]), min(leading, len(mean)))

    def sketch(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leading rotated coordinates, followed by the norm of the remaining ones."""
        with np.errstate(over="ignore", invalid="ignore"):
            rotated = (np.asarray(points, float) - self.mean) @ self.axes
            residual = _norms(rotated[:, self.leading :])
            return np.column_stack([rotated[:, : self.leading], residual]).astype(
                np.float32
            )


@dataclass(frozen=True)
class CentroidAssignments:
    """Results for some `rows` of a batch: integer points, nearest centroids, squared distances, evaluation counts."""

    rows: np.ndarray
    points: np.ndarray
    centroids: np.ndarray
    distances: np.ndarray
    n_measured: np.ndarray


class CentroidSearch:
    """Exact search for any finite point, using int64 for small norms and Python integers otherwise."""

    def __init__(self, centroids: np.ndarray, rotation: Rotation):
        self._centroids = centroids
        self._sketches = rotation.sketch(centroids)
        self._norms = _norms(centroids)

    def nearest(
        self, points: np.ndarray, sketches: np.ndarray
    ) -> Iterator[CentroidAssignments]:
        fits_int64 = np.maximum(_norms(points), self._norms.min()) <= _SHORT_NORM
        for mask, max_norm, dtype in (fits_int64, _RIVAL_NORM, np.int64), (
            ~fits_int64,
            np.inf,
            object,
        ):
            if len(rows := np.flatnonzero(mask)):
                eligible = np.flatnonzero(self._norms <= max_norm)
                int_points = to_integer_array(points[rows]).astype(dtype)
                candidates = (
                    self._centroids[eligible].astype(dtype),
                    self._sketches[eligible],
                )
                nearest, distances, n_measured = nearest_centroids(
                    int_points, sketches[rows], *candidates
                )
                yield CentroidAssignments(
                    rows,
                    int_points,
                    eligible[nearest.astype(int)],
                    distances,
                    n_measured.astype(int),
                )


def compute_moments(points: np.ndarray) -> np.ndarray:
    """Compute the input to `Rotation.from_moments`, excluding large-norm outliers that would dominate it."""
    inliers = points[_norms(points) <= _SHORT_NORM].astype(float)
    augmented = np.column_stack([inliers, np.ones(len(inliers))])
    return augmented.T @ augmented


def distance_lower_bounds(
    sketches: np.ndarray, centroid_sketches: np.ndarray
) -> np.ndarray:
    """Return each point-centroid pair's projected squared distance plus the squared difference of residual norms."""
    sketches = sketches.astype(float)
    centroid_sketches = centroid_sketches.astype(float)
    with np.errstate(invalid="ignore"):
        squared_norms = (sketches**2).sum(axis=1, keepdims=True) + (
            centroid_sketches**2
        ).sum(axis=1)
        bounds = (
            squared_norms * (1 - _ROUNDING_TOLERANCE)
            - 2 * sketches @ centroid_sketches.T
        )
    # An overflowed sketch must not prune any centroid.
    return np.nan_to_num(bounds, copy=False, posinf=0)


def nearest_centroids(
    points: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> np.ndarray:
    """Return three rows: each point's nearest centroid (first on ties), squared distance and centroids evaluated."""
    dtype, sentinel = (
        (object, np.inf)
        if points.dtype == object
        else (np.int64, np.iinfo(np.int64).max)
    )
    results = np.empty((3, len(points)), dtype)
    for rows in _block_slices(len(points), max(centroids.shape)):
        block = points[rows]
        bounds = distance_lower_bounds(sketches[rows], centroid_sketches)
        row_idx = np.arange(len(block))
        best_guess = bounds.argmin(axis=1)
        distances = np.full(bounds.shape, sentinel, dtype)
        distances[row_idx, best_guess] = upper_bounds = _squared_distances(
            block, centroids[best_guess]
        )

        is_candidate = bounds <= upper_bounds[:, None]
        is_candidate[row_idx, best_guess] = False
        point, centroid = np.nonzero(is_candidate)
        for chunk in _block_slices(len(point), centroids.shape[1]):
            distances[point[chunk], centroid[chunk]] = _squared_distances(
                block[point[chunk]], centroids[centroid[chunk]]
            )
        results[:, rows] = (
            distances.argmin(axis=1),
            distances.min(axis=1),
            is_candidate.sum(axis=1) + 1,
        )
    return results


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = points - centroids
    return np.einsum("ij,ij->i", differences, differences)


def _norms(points: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.linalg.norm(np.asarray(points, float), axis=1)


def _block_slices(n_rows: int, width: int) -> list[slice]:
    rows_per_block = max(_MAX_VALUES_PER_BLOCK // width, 1)
    return [
        slice(start, start + rows_per_block)
        for start in range(0, n_rows, rows_per_block)
    ]
