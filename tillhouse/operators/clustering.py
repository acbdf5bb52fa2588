"""Deterministic k-means for low-dimensional points, independent of partitioning.

MLlib's k-means seeds from per-partition samples, so its clusters change with the partitioning, and
each restart costs more passes. Here one pass bins the points into a fixed grid, the restarts run on
that bounded summary, and the best result is refined with Lloyd's algorithm over all points.
Coordinates are summed as fixed-point integers, so summation order does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_COORDINATES = 4
_RESOLUTION = 100_000

# The grid spans +/- 4 standard deviations with 17 cells per dimension; outliers are clamped to the
# outermost cells.
_CELLS_PER_UNIT = 2
_OUTER_CELL = 8

_NUM_RESTARTS = 16
_MAX_STEPS = 1000
_SETTLED = 0.02


def cluster(points: DataFrame, coordinates: Sequence[Column], k: int) -> Column:
    """Fit ``k`` clusters on the standardised coordinates and return the cluster ID as a column.

    ``points`` is scanned several times, so it should be cheap to read. Raises ``RuntimeError`` if
    the centres do not converge.
    """
    if len(coordinates) > _MAX_COORDINATES:
        raise ValueError(
            f"the grid is only small enough for {_MAX_COORDINATES} coordinates"
        )
    features = _standardise(points, coordinates)
    cells = [F.round(feature * _CELLS_PER_UNIT) for feature in features]
    cells = [
        F.greatest(F.least(cell, F.lit(_OUTER_CELL)), F.lit(-_OUTER_CELL))
        for cell in cells
    ]
    weights, means = _group_means(points, cells, features)
    if len(weights) < 2:
        return F.lit(0)

    centres = _choose_initial_centres(weights, means, k)
    for _ in range(_MAX_STEPS):
        centres = _fill_missing_centres(points, features, centres, k)
        cluster_id = _nearest_centre(features, centres)["number"]
        _, new_centres = _group_means(points, [cluster_id], features)
        if (
            new_centres.shape == centres.shape
            and np.abs(new_centres - centres).max() < _SETTLED
        ):
            return cluster_id
        centres = new_centres
    raise RuntimeError(f"the clusters have not settled after {_MAX_STEPS} steps")


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * _RESOLUTION).cast("bigint")


def _standardise(points: DataFrame, coordinates: Sequence[Column]) -> list[Column]:
    """Scale each coordinate to zero mean and unit variance. Constant coordinates become 0."""
    fixed_point_cols = [
        _to_fixed_point(coordinate).cast("decimal(18,0)") for coordinate in coordinates
    ]
    count, *sums = points.agg(
        F.count("*"), *[F.sum(v) for c in fixed_point_cols for v in (c, c * c)]
    ).first()
    features = []
    for coordinate, total, sum_squares in zip(
        coordinates, sums[::2], sums[1::2], strict=True
    ):
        stddev = (
            (count * int(sum_squares) - int(total) ** 2) ** 0.5 / count if count else 0
        )
        centred = coordinate * _RESOLUTION - int(total or 0) / max(count, 1)
        features.append(centred / stddev if stddev else F.lit(0.0))
    return features


def _group_means(
    points: DataFrame, group_cols: Sequence[Column], features: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's size and mean, sorted by key. The number of groups must be bounded."""
    totals = points.groupBy(F.array(*group_cols).cast("array<int>").alias("group")).agg(
        F.count("*"), *[F.sum(_to_fixed_point(feature)) for feature in features]
    )
    rows = [row[1:] for row in sorted(totals.collect())]
    stats = np.array(rows, float).reshape(-1, 1 + len(features))
    return stats[:, 0], stats[:, 1:] / stats[:, :1] / _RESOLUTION


def _nearest_centre(features: Sequence[Column], centres: np.ndarray) -> Column:
    """Return the nearest centre's squared ``distance`` and ``number``. Needs at least 2 centres."""
    candidates = []
    for cluster_id, centre in enumerate(centres.tolist()):
        distance = sum(
            (feature - value) ** 2
            for feature, value in zip(features, centre, strict=True)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("number"))
        )
    return F.least(*candidates)


def _fill_missing_centres(
    points: DataFrame, features: Sequence[Column], centres: np.ndarray, k: int
) -> np.ndarray:
    """Add centres by farthest-point selection until there are ``k`` or no distinct points remain."""
    while len(centres) < k:
        distance_and_point = F.struct(
            _nearest_centre(features, centres)["distance"], *features
        )
        distance, *farthest = points.agg(F.max(distance_and_point)).first()[0]
        if distance * _RESOLUTION**2 < len(features):
            break
        centres = np.vstack([centres, farthest])
    return centres


def _choose_initial_centres(
    weights: np.ndarray, means: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centres from several runs of weighted k-means++ on the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = means[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_STEPS):
            assignments = squared_distances(centres).argmin(axis=1)
            masks = [assignments == cluster_id for cluster_id in np.unique(assignments)]
            new_centres = np.array(
                [np.average(means[m], axis=0, weights=weights[m]) for m in masks]
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    candidates = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    best = min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return np.array(sorted(best.tolist()))
