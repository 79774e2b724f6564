"""Storm footprints (connected components of high-wave nodes) and their tracks over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, union_extent, extent
from shoalmesh.functions.instants import epoch_hour
from shoalmesh.operators.components import connected_components
from shoalmesh.operators.neighbours import join_adjacent_values
from shoalmesh.operators.topology import EDGE_KEY, build_edges
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize

# Minimum significant wave height, in metres, for a node to be part of a storm footprint.
STORM_WAVES_M = 3.0


def find_storm_footprints(
    values: DataFrame,
    faces: DataFrame,
    nodes: DataFrame,
    threshold_m: float = STORM_WAVES_M,
) -> DataFrame:
    """Return each time step's storm footprints with their node count, peak hs and extent."""
    return _aggregate_footprints(_members(values, faces, nodes, threshold_m), "time_id")


def build_storm_tracks(
    values: DataFrame,
    faces: DataFrame,
    nodes: DataFrame,
    times: DataFrame,
    threshold_m: float = STORM_WAVES_M,
) -> DataFrame:
    """Link footprints into storm tracks and return their duration, size, peak hs and extent.

    Footprints in consecutive hours are linked if they share a node, so a storm may split and
    merge. A track is identified by `start_utc` and the minimum `footprint_id` in that hour.
    """
    key_cols = ["time_utc", "footprint_id"]
    previous_key_cols = ["earlier_utc", "earlier_id"]
    members = materialize(
        _members(values, faces, nodes, threshold_m).join(times, "time_id")
    )
    footprints, _ = assign_row_numbers(
        _aggregate_footprints(members, "time_utc"), key_cols, "patch"
    )

    node_window = Window.partitionBy("node_id").orderBy("time_utc")
    lag_cols = (
        F.lag(name).over(node_window).alias(alias)
        for name, alias in zip(key_cols, previous_key_cols)
    )
    footprint_numbers = footprints.select(*key_cols, "patch")
    overlap_edges = (
        members.select(*key_cols, *lag_cols)
        .where(epoch_hour("time_utc") - epoch_hour("earlier_utc") == 1)
        .distinct()
        .join(footprint_numbers.toDF(*previous_key_cols, "node_lo"), previous_key_cols)
        .join(footprint_numbers.toDF(*key_cols, "node_hi"), key_cols)
    )
    return (
        footprints.join(
            connected_components(overlap_edges).toDF("patch", "track"), "patch", "left"
        )
        .groupBy(F.coalesce("track", "patch").alias("track"))
        .agg(
            F.min("time_utc").alias("start_utc"),
            F.min_by("footprint_id", "patch").alias("footprint_id"),
            F.max("time_utc").alias("end_utc"),
            F.count("*").alias("n_footprints"),
            F.sum("n_nodes").alias("node_hours"),
            F.max("peak_hs").alias("peak_hs"),
            *union_extent(BOUNDS).aliased(),
        )
        .drop("track")
    )


def _members(
    values: DataFrame, faces: DataFrame, nodes: DataFrame, threshold_m: float
) -> DataFrame:
    """Return storm values with their position and `footprint_id`, the component's minimum node id."""
    storm_values = materialize(
        values.where(F.col("hs") >= threshold_m)
        .join(nodes, "node_id")
        .select("time_id", "node_id", "hs", "lon", "lat")
    )
    mesh_edges = materialize(build_edges(faces).select(*EDGE_KEY)).toDF(
        "node_id", "neighbour"
    )
    storm_nodes = storm_values.select("time_id", "node_id")
    storm_edges = join_adjacent_values(
        mesh_edges, storm_nodes, storm_nodes.toDF("time_id", "neighbour")
    ).selectExpr("time_id", "node_id AS node_lo", "neighbour AS node_hi")
    labelled = storm_values.join(
        connected_components(storm_edges, "time_id"), ["time_id", "node_id"], "left"
    )
    return labelled.selectExpr(
        *storm_values.columns, "coalesce(component_id, node_id) AS footprint_id"
    )


def _aggregate_footprints(members: DataFrame, time_col: str) -> DataFrame:
    return members.groupBy(time_col, "footprint_id").agg(
        F.count("*").alias("n_nodes"),
        F.max("hs").alias("peak_hs"),
        *extent("lon", "lat").aliased(),
    )
