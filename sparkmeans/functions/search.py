"""Nearest centroids in large models, by binary search.

The clustering distance ``|sum_i (c_i - x_i)|`` depends on coordinate sums alone, but for rounding.  Centroids are
therefore sorted by their sums once, and each row finds the closest sums in logarithmic time.  All
centroids whose distance could equal the least one within rounding are then compared by the exact
expression, its terms added left to right, so that ties fall as they do in a full scan.

The sorted model travels with the function, as a broadcast where it is large.  It takes ``8 * k * (d + 2)``
bytes in each worker, so its size follows from k and not from the data.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors get these functions with the tasks and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_AT_ONCE = 1 << 20
ROUNDING = 2.0**-50


def nearest_finder(ids: np.ndarray, centers: np.ndarray, highest: bool) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from points (one per row) to their least distances and the ids of the nearest centroids."""
    dim = centers.shape[1]
    sums = centers.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, centers, keys = sums[order], centers[order], (-ids if highest else ids)[order]
    largest = np.abs(centers).sum(axis=1).max()

    def compare(points: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact distances of each point to its candidates: ``counts`` centroids from each of its two starts."""
        runs = counts.sum(axis=1)
        first = np.cumsum(runs) - runs
        flat = counts.reshape(-1)
        nth = np.arange(runs.sum()) - np.repeat(np.cumsum(flat) - flat, flat)
        candidate, point = np.repeat(starts.reshape(-1), flat) + nth, np.repeat(np.arange(len(points)), runs)
        total = centers[candidate, 0] - points[point, 0]
        for i in range(1, dim):
            total = total + (centers[candidate, i] - points[point, i])
        distance = np.abs(total)
        least = np.minimum.reduceat(distance, first)
        tied = np.where(distance == np.repeat(least, runs), keys[candidate], np.iinfo(np.int64).max)
        return least, np.minimum.reduceat(tied, first)

    def find(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = points.sum(axis=1)
        slack = ROUNDING * (dim + 2) * (largest + np.abs(points).sum(axis=1))
        after = np.searchsorted(sums, own)
        best = np.minimum(np.abs(sums[np.maximum(after - 1, 0)] - own), np.abs(sums[np.minimum(after, len(sums) - 1)] - own))
        below = [np.searchsorted(sums, own - best - slack, "left"), np.searchsorted(sums, own - best + slack, "right")]
        above = [np.searchsorted(sums, own + best - slack, "left"), np.searchsorted(sums, own + best + slack, "right")]
        above[0] = np.maximum(above[0], below[1])
        starts = np.stack((below[0], above[0]), axis=1)
        counts = np.stack((below[1] - below[0], np.maximum(above[1] - above[0], 0)), axis=1)
        distances, nearest = np.empty(len(points)), np.empty(len(points), np.int64)
        pairs, low = np.cumsum(counts.sum(axis=1)), 0
        while low < len(points):
            before = pairs[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(pairs, before + PAIRS_AT_ONCE, "right")))
            distances[low:high], nearest[low:high] = compare(points[low:high], starts[low:high], counts[low:high])
            low = high
        return distances, -nearest if highest else nearest

    return find


def nearest_by_search(features: Sequence[Column], centers: Sequence[tuple[int, Sequence[float]]], ties: str) -> Column:
    """Struct ``(distance DOUBLE, cluster_id INT)`` of the nearest centroid; NULL where a feature is missing."""
    ids, points = np.array([int(i) for i, _ in centers]), np.array([list(c) for _, c in centers], float)
    finite = np.isfinite(points).all(axis=1)
    if not finite.any():
        return F.lit(None).cast("struct<distance:double,cluster_id:int>")
    find = nearest_finder(ids[finite], points[finite], ties == "highest")

    @F.arrow_udf("struct<distance: double, cluster_id: int>")
    def nearest(*columns: pa.Array) -> pa.Array:
        points = np.stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns], axis=1)
        known = np.isfinite(points).all(axis=1)
        distances, clusters = np.zeros(len(points)), np.zeros(len(points), np.int64)
        if known.any():
            distances[known], clusters[known] = find(points[known])
        return pa.StructArray.from_arrays([pa.array(distances), pa.array(clusters, pa.int32())], ["distance", "cluster_id"], mask=pa.array(~known))

    return nearest(*features)
