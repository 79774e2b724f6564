"""Empirical orthogonal functions of wave height, computed by block power iteration.

The node-by-time anomaly matrix is never built in dense form. It is stored as a table of known
entries, and multiplying it by a block of vectors is a join and a sum. Missing values are treated
as their node's mean. Entries and patterns stay partitioned by node across iterations. Only the
series, whose size is bounded by the time axis, and a small Gram matrix leave those partitions.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.plans.limits import limit, repartition_by_row_count
from shoalmesh.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Number of extra vectors in the block, which speed up convergence of the requested modes.
_OVERSAMPLING = 5
# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_NOISE_FLOOR = 1e-12


def compute_leading_modes(
    values: DataFrame, n_modes: int = 3, tolerance: float = 1e-3
) -> tuple[DataFrame, DataFrame]:
    """Compute the spatial patterns (node_id) and time series (time_id) of the leading modes.

    Both have the columns mode_no, value and explained_share. Patterns are orthonormal with a
    non-negative sum. A series is the projection of the anomalies onto its pattern, in metres, so
    pattern times series, summed over the modes, approximates hs minus the node's mean. Iteration
    stops when the relative increase in each mode's explained variance is at most `tolerance`.
    """
    node_window = Window.partitionBy("node_id")
    has_variance = F.min("hs").over(node_window) < F.max("hs").over(node_window)
    anomaly = F.when(has_variance, F.col("hs") - F.avg("hs").over(node_window)).alias(
        "anomaly"
    )
    values, n_values = materialize_with_count(values.select("node_id", "time_id", "hs"))
    values_by_node = repartition_by_row_count(values, n_values, "node_id")
    # Caching preserves the partitioning by node, so multiplications do not reshuffle the entries.
    # Lost partitions are recomputed from the materialized values.
    anomalies = values_by_node.select("node_id", "time_id", anomaly).dropna().persist()
    try:
        return _run_subspace_iteration(anomalies, n_modes, tolerance)
    finally:
        anomalies.unpersist()


def _run_subspace_iteration(
    anomalies: DataFrame, n_modes: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    total_variance = anomalies.agg(F.expr("sum(anomaly * anomaly)")).first()[0] or 1.0
    block_size = n_modes + _OVERSAMPLING
    initial_vectors = (
        F.xxhash64("time_id", F.lit(i)) / 2.0**63 for i in range(block_size)
    )
    time_steps, n_steps = materialize_with_count(anomalies.select("time_id").distinct())
    can_broadcast = n_steps <= limit(anomalies.sparkSession, "broadcastRows")
    series = time_steps.select("time_id", *_vector_columns(initial_vectors))
    variance_ratios, converged = np.zeros(n_modes), False
    while not converged:
        raw_patterns = _multiply(
            anomalies, F.broadcast(series) if can_broadcast else series, "node_id"
        )
        raw_patterns.persist()
        try:
            eigenvalues, eigenvectors = _compute_principal_axes(
                raw_patterns.agg(_gram_matrix_aggregate(raw_patterns)).first()[0],
                block_size,
            )
            whitening_matrix = eigenvectors * _safe_inverse_sqrt(eigenvalues)
            patterns = _transform_vectors(raw_patterns, whitening_matrix).hint(
                "shuffle_hash"
            )
            amplitudes, metrics = materialize_with_metrics(
                _multiply(anomalies, patterns, "time_id"),
                inner=_gram_matrix_aggregate(patterns),
            )
            eigenvalues, eigenvectors = _compute_principal_axes(
                metrics["inner"], block_size
            )
            previous_ratios, variance_ratios = (
                variance_ratios,
                eigenvalues[:n_modes] / total_variance,
            )
            if converged := np.all(
                variance_ratios - previous_ratios <= tolerance * variance_ratios
            ):
                patterns = materialize(
                    _transform_vectors(
                        raw_patterns, whitening_matrix @ eigenvectors[:, :n_modes]
                    )
                )
        finally:
            raw_patterns.unpersist()
        series = _transform_vectors(
            amplitudes, eigenvectors * _safe_inverse_sqrt(eigenvalues)
        )

    pattern_sums = np.array(
        patterns.agg(*map(F.sum, patterns.columns[1:])).first(), dtype=float
    )
    signs = np.diag(np.where(pattern_sums < 0, -1.0, 1.0))
    factors = _transform_vectors(patterns, signs), _transform_vectors(
        amplitudes, eigenvectors[:, :n_modes] @ signs
    )
    return tuple(_unpivot_modes(factor, variance_ratios) for factor in factors)


def _multiply(anomalies: DataFrame, vectors: DataFrame, output_key: str) -> DataFrame:
    """Multiply the anomaly matrix by the vectors, returning one row per `output_key`."""
    join_key, *vector_cols = vectors.columns
    dot_products = (F.expr(f"sum(anomaly * {name}) AS {name}") for name in vector_cols)
    return anomalies.join(vectors, join_key).groupBy(output_key).agg(*dot_products)


def _gram_matrix_aggregate(vectors: DataFrame) -> Column:
    """Return an aggregate expression for the lower triangle of the vectors' Gram matrix."""
    vector_cols = vectors.columns[1:]
    index_pairs = zip(*np.tril_indices(len(vector_cols)))
    products_sql = ", ".join(
        f"coalesce(sum({vector_cols[i]} * {vector_cols[j]}), 0D)"
        for i, j in index_pairs
    )
    return F.expr(f"array({products_sql})")


def _compute_principal_axes(
    lower_triangle: list[float], block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of a Gram matrix, largest eigenvalue first."""
    gram_matrix = np.zeros((block_size, block_size))
    gram_matrix[np.tril_indices(block_size)] = lower_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    return (
        np.where(eigenvalues > _NOISE_FLOOR * eigenvalues.max(), eigenvalues, 0.0)[
            ::-1
        ],
        eigenvectors[:, ::-1],
    )


def _safe_inverse_sqrt(eigenvalues: np.ndarray) -> np.ndarray:
    return np.divide(
        1, np.sqrt(eigenvalues), out=np.zeros_like(eigenvalues), where=eigenvalues > 0
    )


def _transform_vectors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    key_col, *vector_cols = vectors.columns
    linear_combinations = (
        F.expr(
            " + ".join(
                f"{name} * {weight!r}D" for name, weight in zip(vector_cols, weights)
            )
        )
        for weights in matrix.T.tolist()
    )
    return vectors.select(key_col, *_vector_columns(linear_combinations))


def _vector_columns(columns) -> list[Column]:
    return [column.alias(f"v{index}") for index, column in enumerate(columns)]


def _unpivot_modes(vectors: DataFrame, variance_ratios: np.ndarray) -> DataFrame:
    key_col, *vector_cols = vectors.columns
    stack_args = ", ".join(
        f"{mode_no}, {name}, {ratio!r}D"
        for mode_no, (name, ratio) in enumerate(
            zip(vector_cols, variance_ratios.tolist()), start=1
        )
    )
    stack_sql = (
        f"stack({len(vector_cols)}, {stack_args}) AS (mode_no, value, explained_share)"
    )
    return vectors.selectExpr(key_col, stack_sql).where("explained_share > 0")
