"""K-means clustering for weighted 2D points.

Spark ML's estimator can produce empty clusters and does not accept initial centers. This version
initializes from the best of several runs on a coarse grid of the points, so Lloyd's algorithm needs
only one or two passes over the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_CELLS_PER_AXIS = 64
_NUM_INIT_RUNS = 12
_ITERATIONS_PER_INIT = 60


def _squared_distances(centers: np.ndarray) -> Column:
    x, y = F.col("x"), F.col("y")
    return F.array(
        *((x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centers.tolist())
    )


def nearest_center(centers: np.ndarray) -> Column:
    """Return the index of the center closest to the point in columns ``x`` and ``y``."""
    distances = _squared_distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroids(points: DataFrame, *group_cols: Column) -> np.ndarray:
    """Collect each group's weighted mean x, mean y and total weight, sorted by group.

    The result is collected to the driver, so the number of groups must be bounded.
    """
    means = (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in "xy")
    rows = sorted(points.groupBy(*group_cols).agg(*means, F.sum("weight")).collect())
    return np.array([row[len(group_cols) :] for row in rows], dtype=float)


def _initialize_centers(cells: np.ndarray, k: int) -> np.ndarray:
    """Run k-means++ several times on the grid cells and return the lowest-cost centers."""
    coords, weights = cells[:, :2], cells[:, 2]
    rng = np.random.default_rng(0)

    def sq_distances(centers: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centers) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centers = rng.choice(coords, 1, p=weights / weights.sum())
        while len(centers) < min(k, len(coords)):
            costs = weights * sq_distances(centers).min(axis=1)
            centers = np.vstack([centers, rng.choice(coords, p=costs / costs.sum())])
        for _ in range(_ITERATIONS_PER_INIT):
            membership = (
                np.eye(len(centers))[sq_distances(centers).argmin(axis=1)].T * weights
            )
            weight_sum = membership.sum(axis=1, keepdims=True)
            centers = np.divide(
                membership @ coords, weight_sum, out=centers, where=weight_sum > 0
            )
        return centers

    candidates = (run_kmeans() for _ in range(_NUM_INIT_RUNS))
    return min(
        candidates, key=lambda centers: weights @ sq_distances(centers).min(axis=1)
    )


def fit_centers(
    points: DataFrame, k: int, extent: float, tolerance: float
) -> np.ndarray:
    """Fit centers to distinct ``x``, ``y``, ``weight`` points spanning at most ``extent`` per axis.

    Returns ``k`` centers, or one per point if there are fewer points. No cluster is empty, and each
    center is within ``tolerance`` of its cluster mean. Cache ``points``, as it is read repeatedly.
    """
    cell_size = (extent or 1) / GRID_CELLS_PER_AXIS
    grid = _centroids(
        points, F.floor(F.col("x") / cell_size), F.floor(F.col("y") / cell_size)
    )
    if len(grid) == 0:
        return np.zeros((1, 2))
    centers = _initialize_centers(grid, k)
    while True:
        means = _centroids(points, nearest_center(centers))[:, :2]
        if len(means) < k:
            sq_dist = F.array_min(_squared_distances(means))
            farthest, count = points.agg(
                F.max_by(F.array("x", "y"), sq_dist), F.count("*")
            ).first()
            if count > len(means):
                centers = np.vstack([means, farthest])
                continue
        if (
            len(means) == len(centers)
            and np.hypot(*(means - centers).T).max() <= tolerance
        ):
            return centers
        centers = means
