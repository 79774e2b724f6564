"""Radius and k-nearest-neighbour searches on nodes, by great-circle distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS
from shoalmesh.functions.sphere import (
    EARTH_RADIUS_M,
    circle_bounding_boxes,
    distance_m,
    normalize_lon_lat,
    unit_vector,
)
from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.grid import join_points_to_boxes
from shoalmesh.plans.joins import drop_nulls
from shoalmesh.plans.limits import limit
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize

# Each group of the search tree holds up to 2**5 nodes, or that many groups of the level below.
_FAN_OUT_BITS = 5
_AXES = ("x", "y", "z")
# Bounds are chord lengths on the unit sphere. The tolerance, 6 micrometres, allows for rounding.
_UNIT_SPHERE_DIAMETER = 2.0
_DISTANCE_TOLERANCE = 1e-12


def find_nodes_within_radius(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each point (lon, lat, radius_m) to nodes in range, adding `node_id` and `distance_m`."""
    search_boxes = materialize(
        points.select("*", F.inline(circle_bounding_boxes("lon", "lat", "radius_m")))
    )
    map_x, map_y = normalize_lon_lat("lon", "lat")
    normalized_nodes = nodes.select(
        *_node_columns(), map_x.alias("map_x"), map_y.alias("map_y")
    )
    return (
        join_points_to_boxes(normalized_nodes, search_boxes, "map_x", "map_y", BOUNDS)
        .select(*points.columns, "node_id", _distance_to_node())
        .where(F.col("distance_m") <= F.col("radius_m"))
    )


def find_nearest_nodes(
    points: DataFrame, nodes: DataFrame, k: int, within_m: str | None = None
) -> DataFrame:
    """Join each point (lon, lat) to its `k` nearest nodes, adding nearness, node_id and distance_m.

    Ties are broken by lowest node_id. `within_m` optionally names a column with each point's
    maximum distance; by default the search is unbounded. The result is exact however far a point
    lies from the mesh. Positions are deduplicated, so each is searched once.
    """
    initial_bound = (
        F.max(within_m) / EARTH_RADIUS_M
        if within_m
        else F.max(F.lit(_UNIT_SPHERE_DIAMETER))
    )
    query_points = points.groupBy("lon", "lat").agg(initial_bound.alias("bound"))
    distance_window = Window.partitionBy("place").orderBy("distance_m", "node_id")
    nearest_nodes = (
        _candidates(query_points, _limit_nodes_per_position(nodes, k), k)
        .select("place", "lon", "lat", "node_id", _distance_to_node())
        .withColumn("nearness", F.row_number().over(distance_window))
        .where(F.col("nearness") <= k)
    )
    result = points.join(nearest_nodes, ["lon", "lat"])
    if within_m:
        result = result.where(F.col("distance_m") <= F.col(within_m))
    return result.select(*points.columns, "nearness", "node_id", "distance_m")


def _limit_nodes_per_position(nodes: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest node ids per position, since no others can be among the `k` nearest."""
    row_number = F.row_number().over(
        Window.partitionBy("lon", "lat").orderBy("node_id")
    )
    ranked = nodes.select("node_id", "lon", "lat", row_number.alias("_place"))
    return ranked.where(F.col("_place") <= k).drop("_place")


def _candidates(query_points: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Return a small superset of each query point's `k` nearest nodes, using branch and bound.

    Query points and nodes are ranked together along a Hilbert curve. Consecutive ranks form a
    hierarchy of groups with bounding boxes, so group sizes are bounded regardless of density. Each
    query point gets an initial distance bound from its neighbours in that order. The search then
    descends one level per join, pruning groups beyond the bound and tightening the bound.
    """
    entries = with_hilbert_index(
        nodes.unionByName(query_points, allowMissingColumns=True), "curve"
    )
    ranked, n_entries = assign_row_numbers(
        entries, ["curve", "lon", "lat", "node_id"], "rank"
    )
    ranked = drop_nulls(ranked, ["lon", "lat"]).withColumns(
        {"parent": _parent_group("rank"), **dict(zip(_AXES, unit_vector("lon", "lat")))}
    )
    nodes = ranked.where(F.isnotnull("node_id"))
    n_levels = max(1, (max(n_entries - 1, 1).bit_length() - 1) // _FAN_OUT_BITS)
    groups = materialize(_build_group_hierarchy(nodes, n_levels))
    groups = drop_nulls(groups, groups.columns).withColumn(
        "parent", _parent_group("group")
    )
    leaf_nodes = nodes.select(
        "parent",
        (F.col("rank") % k).alias("share"),
        *_node_columns(),
        *(F.col(axis).alias(f"node_{axis}") for axis in _AXES),
    )

    query_columns = ["place", "lon", "lat", *_AXES]
    node_distance = _norm("node_{0} - {0}")
    # The nearest nodes of k disjoint buckets are k distinct nodes. An empty bucket gives no bound.
    min_distance_per_bucket = (
        F.min(
            F.when(F.col("share") == bucket, node_distance).otherwise(
                _UNIT_SPHERE_DIAMETER
            )
        )
        for bucket in range(k)
    )
    frontier = (
        ranked.where(F.isnull("node_id"))
        .withColumnRenamed("rank", "place")
        .join(leaf_nodes, "parent", "left")
        .groupBy("parent", *query_columns)
        .agg(
            F.least(
                F.min("bound"), F.array_max(F.array(*min_distance_per_bucket))
            ).alias("bound")
        )
        .withColumn("parent", F.shiftright("parent", n_levels * _FAN_OUT_BITS))
    )

    # If a group has at least k nodes, its box's farthest corner bounds the k-th nearest distance.
    upper_bound = F.when(
        F.col("n_nodes") >= k, _norm("greatest({0} - min_{0}, max_{0} - {0})")
    )
    box_distance = _norm("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
    tightened_bound = F.least(
        "bound", F.min("promise").over(Window.partitionBy("place"))
    )
    is_within_bound = F.col("gap") <= F.col("bound") + _DISTANCE_TOLERANCE
    for level in range(n_levels, 0, -1):
        children = groups.where(F.col("level") == level)
        if n_entries >> (level * _FAN_OUT_BITS) < limit(
            nodes.sparkSession, "broadcastRows"
        ):
            children = F.broadcast(children)
        frontier = (
            frontier.join(children, "parent")
            .withColumns({"gap": box_distance, "promise": upper_bound})
            .where(is_within_bound)
            .withColumn("bound", tightened_bound)
            .where(is_within_bound)
            .select(*query_columns, "bound", F.col("group").alias("parent"))
        )
    return (
        frontier.join(leaf_nodes, "parent")
        .withColumn("gap", node_distance)
        .where(is_within_bound)
    )


def _build_group_hierarchy(nodes: DataFrame, n_levels: int) -> DataFrame:
    """Return the node count and 3D bounding box of every group at every level."""
    return (
        nodes.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(n_levels))))
        .groupBy(
            "level", F.expr(f"shiftright(rank, level * {_FAN_OUT_BITS})").alias("group")
        )
        .agg(
            F.count("*").alias("n_nodes"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
    )


def _parent_group(index_column: str) -> Column:
    return F.shiftright(index_column, _FAN_OUT_BITS)


def _norm(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on axis {0}."""
    components = (component_template.format(axis) for axis in _AXES)
    return F.expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def _node_columns() -> list[Column]:
    return [
        F.col("node_id"),
        F.col("lon").alias("node_lon"),
        F.col("lat").alias("node_lat"),
    ]


def _distance_to_node() -> Column:
    return distance_m("lon", "lat", "node_lon", "node_lat").alias("distance_m")
