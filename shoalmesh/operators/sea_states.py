"""Typical sea states: k-means on standardised wave height and period.

Clusters are initialised from quantile bins instead of random seeds, so runs are reproducible.
Each scan assigns all values to their nearest centroid and aggregates them by cluster and cell of
a fixed grid. Reassigning those few aggregates on the driver needs no further scan and can only
lower the error, so two or three scans are enough instead of dozens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.plans.scratch import materialize_with_metrics

_AXES = ("hs", "tp")
# Grid resolution in cells per standard deviation, and extent in cells on each side of the mean.
_CELLS_PER_UNIT = 8
_CELLS_PER_SIDE = 48


def typical_states(
    values: DataFrame,
    height_classes: int = 3,
    period_classes: int = 2,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return `height_classes * period_classes` centroids in ascending order, with value counts.

    Iterates until every centroid is within `tolerance` standard deviations of its cluster's mean.
    The result is empty if a column is constant or there are fewer distinct values than clusters.
    """
    spark = values.sparkSession
    n_clusters = height_classes * period_classes
    empty_result = _create_centroid_table(spark, np.empty((0, 2)), np.empty(0))
    features, metrics = materialize_with_metrics(
        values.select(*_AXES).dropna(),
        mean=F.array(*map(F.avg, _AXES)),
        spread=F.array(*map(F.stddev_pop, _AXES)),
        both_vary=F.expr("min(hs) < max(hs) AND min(tp) < max(tp)"),
    )
    if not metrics["both_vary"]:
        return empty_result
    mean, stddev = metrics["mean"], metrics["spread"]
    points = features.select(
        [
            ((F.col(axis) - mean[i]) / stddev[i]).alias(axis)
            for i, axis in enumerate(_AXES)
        ]
    )

    labels, positions, weights = _aggregate_by_cluster_and_cell(
        points, _initial_cluster(points, height_classes, period_classes)
    )
    if (
        len(set(labels)) < n_clusters
        and points.distinct().limit(n_clusters).count() < n_clusters
    ):
        return empty_result
    while True:
        centroids = _refine_centroids(labels, positions, weights)
        while len(centroids) < n_clusters:
            min_squared_distance = F.array_min(_squared_distances(centroids))
            centroids = np.vstack(
                [centroids, points.orderBy(min_squared_distance.desc(), *_AXES).first()]
            )
        centroids = np.array(sorted(centroids.tolist()))
        distances = _squared_distances(centroids)
        nearest_cluster = F.array_position(distances, F.array_min(distances))
        labels, positions, weights = _aggregate_by_cluster_and_cell(
            points, nearest_cluster
        )
        cluster_means, counts = _compute_centroids(labels, positions, weights)
        if (
            len(cluster_means) == n_clusters
            and np.linalg.norm(cluster_means - centroids, axis=1).max() <= tolerance
        ):
            return _create_centroid_table(spark, centroids * stddev + mean, counts)


def _initial_cluster(
    points: DataFrame, height_classes: int, period_classes: int
) -> Column:
    """Assign initial clusters by height quantile, then by period quantile within each height bin."""

    def compute_quantiles(column: str, n_classes: int) -> Column:
        return F.percentile_approx(
            column, [(i + 1) / n_classes for i in range(n_classes)]
        )

    def build_bin_index_sql(column: str, bounds: list[float]) -> str:
        return " + ".join(f"int({column} > {bound!r}D)" for bound in bounds)

    height_class_sql = build_bin_index_sql(
        "hs", points.agg(compute_quantiles("hs", height_classes)).first()[0]
    )
    period_quantiles = (
        points.groupBy(F.expr(height_class_sql))
        .agg(compute_quantiles("tp", period_classes))
        .collect()
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {index * period_classes} + {build_bin_index_sql('tp', bounds)}"
        for index, bounds in period_quantiles
    )
    return F.expr(f"CASE {height_class_sql} {when_clauses} END")


def _aggregate_by_cluster_and_cell(
    points: DataFrame, cluster: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the cluster label, mean position and point count per cluster and grid cell."""
    max_cell = F.lit(_CELLS_PER_SIDE)
    cells = (
        F.least(F.greatest(F.floor(F.col(axis) * _CELLS_PER_UNIT), -max_cell), max_cell)
        for axis in _AXES
    )
    cell_stats = points.groupBy(cluster, *cells).agg(*map(F.avg, _AXES), F.count("*"))
    rows = np.array(sorted(cell_stats.collect()))
    return rows[:, 0], rows[:, 3:5], rows[:, 5]


def _refine_centroids(
    labels: np.ndarray, positions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return centroids from weighted k-means on the aggregates, run until the error stops falling."""
    error = np.inf
    while True:
        centroids, _ = _compute_centroids(labels, positions, weights)
        squared_distances = ((positions[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        previous_error = error
        error = weights @ squared_distances.min(axis=1)
        if not error < previous_error:
            return centroids


def _compute_centroids(
    labels: np.ndarray, positions: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    membership_weights = (labels == np.unique(labels)[:, None]) * weights
    counts = membership_weights.sum(axis=1)
    return membership_weights @ positions / counts[:, None], counts


def _squared_distances(centroids: np.ndarray) -> Column:
    distance_exprs = (
        f"pow(hs - {hs!r}D, 2) + pow(tp - {tp!r}D, 2)" for hs, tp in centroids.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _create_centroid_table(
    spark: SparkSession, centroids: np.ndarray, counts: np.ndarray
) -> DataFrame:
    columns = {
        "state_no": np.arange(1, len(counts) + 1, dtype=np.int32),
        "centre_hs": centroids[:, 0],
        "centre_tp": centroids[:, 1],
        "n_values": counts.astype(np.int64),
    }
    return spark.createDataFrame(pa.table(columns))
