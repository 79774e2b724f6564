"""Impute missing values (holes) in a wave field from their neighbours, in breadth-first layers.

Each patch, a connected component of holes, is independent of the others. Patches that fit in one
task are filled there in a single pass regardless of depth; only larger ones need a Spark job per layer.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.operators.components import connected_components
from shoalmesh.operators.neighbours import join_adjacent_values
from shoalmesh.operators.topology import EDGE_KEY, to_directed_edges, build_edges
from shoalmesh.plans.limits import limit, compute_task_count
from shoalmesh.plans.scratch import materialize, materialize_with_count
from shoalmesh.plans.tasks import build_dense_index, map_partition_arrays

_HOLE_KEY = ["time_id", "node_id"]
_PATCH_KEY = ["time_id", "patch"]
_LINK_COLUMNS = [*_HOLE_KEY, "neighbour", "hs"]
_FILLED_SCHEMA = "time_id long, node_id long, filled_hs double, fill_round int"
# Completed layers are compacted into one table at this interval to keep the query plan small.
_LAYERS_PER_TABLE = 32


def fill_holes(field: DataFrame, faces: DataFrame) -> DataFrame:
    """Return each hole with its `filled_hs` and layer number `fill_round`, both null if unreachable.

    `field` has one row per node_id and time_id, and a null `hs` marks a hole. Each hole is filled
    with the mean of its mesh neighbours that were originally known or filled in the previous layer.
    """
    spark = field.sparkSession
    field = materialize(field.select(*_HOLE_KEY, "hs"))
    holes = materialize(field.where(F.isnull("hs")).select(*_HOLE_KEY))
    arcs = to_directed_edges(materialize(build_edges(faces).select(*EDGE_KEY)))
    neighbour_values = field.withColumnRenamed("node_id", "neighbour")
    links, n_links = materialize_with_count(
        join_adjacent_values(arcs, holes, neighbour_values)
    )
    hole_edges = links.where("hs IS NULL AND node_id < neighbour").selectExpr(
        "time_id", "node_id AS node_lo", "neighbour AS node_hi"
    )
    links = links.join(
        connected_components(hole_edges, "time_id"), _HOLE_KEY, "left"
    ).select(*_LINK_COLUMNS, F.coalesce("component_id", "node_id").alias("patch"))

    filled_tables = []
    if n_links > limit(spark, "taskRows"):
        links = materialize(links)
        patch_sizes = links.groupBy(*_PATCH_KEY).count()
        large_patches, n_large = materialize_with_count(
            patch_sizes.where(F.col("count") > limit(spark, "taskRows"))
        )
        if n_large:
            filled_tables += _fill_by_joins(
                materialize(links.join(large_patches, _PATCH_KEY, "left_semi"))
            )
            links = links.join(large_patches, _PATCH_KEY, "left_anti")
    links_by_patch = links.repartition(
        compute_task_count(spark, n_links), *_PATCH_KEY
    ).select(_LINK_COLUMNS)
    filled_tables.append(
        map_partition_arrays(links_by_patch, _fill_in_task, _FILLED_SCHEMA)
    )
    result = holes.join(reduce(DataFrame.unionByName, filled_tables), _HOLE_KEY, "left")
    return result.select("node_id", "time_id", "filled_hs", "fill_round")


def _fill_by_joins(links: DataFrame) -> list[DataFrame]:
    completed_layers = []
    recent_layers = []
    fill_round = 0
    known_links = links.where(F.isnotnull("hs"))
    while True:
        fill_round += 1
        layer = known_links.groupBy(*_HOLE_KEY).agg(F.avg("hs").alias("filled_hs"))
        # A layer only borders itself and its adjacent layers, so excluding the last two is enough.
        for previous_layer in recent_layers:
            layer = layer.join(previous_layer, _HOLE_KEY, "left_anti")
        layer, n_filled = materialize_with_count(
            layer.withColumn("fill_round", F.lit(fill_round))
        )
        if not n_filled:
            return completed_layers
        completed_layers = [*completed_layers, layer]
        recent_layers = [*recent_layers[-1:], layer]
        if len(completed_layers) > _LAYERS_PER_TABLE:
            completed_layers = [
                materialize(reduce(DataFrame.unionByName, completed_layers))
            ]
        frontier = layer.selectExpr(
            "time_id", "node_id AS neighbour", "filled_hs AS hs"
        )
        known_links = links.drop("hs").join(frontier, ["time_id", "neighbour"])


def _fill_in_task(
    time: np.ndarray, node: np.ndarray, neighbour: np.ndarray, neighbour_hs: np.ndarray
) -> list[np.ndarray]:
    times, ids, indices = build_dense_index(
        np.tile(time, 2), np.concatenate([node, neighbour])
    )
    hole, source = indices.reshape(2, -1)
    hs = np.full(len(ids), np.nan)
    layer = np.zeros(len(ids), dtype=np.int32)
    hs[source] = neighbour_hs
    fill_round = 0
    while (is_known := ~np.isnan(hs[source])).any():
        fill_round += 1
        frontier, group_index = np.unique(hole[is_known], return_inverse=True)
        hs[frontier] = np.bincount(group_index, hs[source[is_known]]) / np.bincount(
            group_index
        )
        layer[frontier] = fill_round
        is_unfilled = layer[hole] == 0
        hole = hole[is_unfilled]
        source = source[is_unfilled]
    return [column[layer > 0] for column in (times, ids, hs, layer)]
