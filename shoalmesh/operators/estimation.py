"""Estimate the number of nodes in a box from a fixed-size equi-depth histogram.

Nodes are split into 100 strips by lon and each strip into 100 buckets by lat, all with equal
counts. Each side of a box then crosses one strip, or one bucket per strip: 1% of the nodes.
A bucket's quantiles locate that crossing to within 0.9% of its nodes, and each of the four corner
buckets adds an error of at most a quarter of its count. For any node distribution, the estimation
error is therefore at most 0.05% of the total node count, plus one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, Box, extent, is_reversed
from shoalmesh.plans.grid import join_intersecting_boxes
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize

_BUCKETS_PER_AXIS = 100
_NUM_QUANTILES = 64
_QUANTILE_ACCURACY = 1_000
_BUCKET_BOX = Box.named("bucket_")


def build_node_histogram(nodes: DataFrame) -> DataFrame:
    """Build up to 10,000 buckets, each with a node count, bounding box and per-axis quantiles."""
    by_lon, n_nodes = assign_row_numbers(
        nodes.select("node_id", "lon", "lat"), ["lon", "node_id"], "rank"
    )
    strips = by_lon.withColumn(
        "strip", F.expr(f"rank * {_BUCKETS_PER_AXIS} div {max(n_nodes, 1)}")
    )
    by_lat, _ = assign_row_numbers(
        strips.drop("rank"), ["strip", "lat", "node_id"], "rank"
    )
    probabilities = [(i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)]
    return by_lat.groupBy(
        F.expr(f"rank * {_BUCKETS_PER_AXIS**2} div {max(n_nodes, 1)} AS bucket")
    ).agg(
        F.count("*").alias("n_nodes"),
        *extent("lon", "lat").aliased("bucket_"),
        F.percentile_approx("lon", probabilities, _QUANTILE_ACCURACY).alias("xs"),
        F.percentile_approx("lat", probabilities, _QUANTILE_ACCURACY).alias("ys"),
    )


def estimate_counts(boxes: DataFrame, histogram: DataFrame) -> DataFrame:
    """Estimate `est_nodes` per box under the tabular range predicate, without reading the node table."""
    boxes = materialize(boxes.select("box_id", *BOUNDS))
    distinct_bounds = boxes.where(~is_reversed(BOUNDS)).select(*BOUNDS).distinct()
    estimates = (
        join_intersecting_boxes(
            distinct_bounds,
            BOUNDS,
            histogram.select("bucket", *_BUCKET_BOX),
            _BUCKET_BOX,
        )
        .join(F.broadcast(histogram.drop(*_BUCKET_BOX)), "bucket")
        .groupBy(*BOUNDS)
        .agg(
            F.sum(
                F.col("n_nodes") * _axis_selectivity("x") * _axis_selectivity("y")
            ).alias("est_nodes")
        )
    )
    return (
        lookup_join(boxes, estimates, BOUNDS).select("box_id", "est_nodes").fillna(0.0)
    )


def _axis_selectivity(axis: str) -> Column:
    """Return the fraction of a bucket's quantiles on one axis that fall within the box."""
    low, high = f"{axis}min", f"{axis}max"
    fraction_sql = (
        f"size(filter({axis}s, at -> at BETWEEN {low} AND {high})) / {_NUM_QUANTILES}"
    )
    return F.expr(
        f"if({low} <= bucket_{low} AND bucket_{high} <= {high}, 1D, {fraction_sql})"
    )
