"""Shared utilities for the small classifiers: bounded sampling of labelled data and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by a hash of their ID, returning doc_id, label and text.

    IDs with missing or conflicting labels are excluded. Documents that share an ID are
    deduplicated, keeping the lexicographically greatest text.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .where("label = highest")
        .select("doc_id", F.col("label").cast("boolean"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    n_steps: int = 300,
    learning_rate: float = 0.3,
) -> np.ndarray:
    """Run Adam with a linearly decaying learning rate, clipping the weights at `lower_bound`."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / n_steps) * direction, lower_bound
        )
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
