"""Shortest paths along mesh edges to the boundary.

The mesh is partitioned into compact tiles of equal, bounded size. Each task computes the shortest
paths within its tile and stores the tile as one row of arrays. Tiles then reconcile the costs of
their shared nodes and propagate any improvements. The iteration count therefore scales with the
number of tiles a path crosses, not its number of edges, and only tiles with updates are recomputed.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.operators.topology import (
    EDGE_KEY,
    to_directed_edges,
    build_edges,
    is_boundary,
    with_edge_lengths,
)
from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.limits import compute_task_count
from shoalmesh.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from shoalmesh.plans.tasks import map_partition_arrays

_COST_COLUMNS = ("distance_m", "hops")
# A tile owns the source nodes of its arcs. Arcs are in CSR format: those of node i start at first_arc[i].
_TILE_SCHEMA = (
    "tile int, node_id array<long>, owns array<boolean>, distance_m array<double>, "
    "hops array<double>, first_arc array<int>, head array<int>, length_m array<double>"
)
_TILE_COSTS_SCHEMA = (
    "tile int, node_id long, owns boolean, distance_m double, hops double, told boolean"
)


def compute_boundary_distances(nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Compute each node's minimum `distance_m` and `hops` to a boundary node, or null if unreachable."""
    tiles = materialize(
        map_partition_arrays(
            _partition_arcs_by_tile(nodes, faces), _compute_local_costs, _TILE_SCHEMA
        )
    )
    cost_tables = [
        tiles.select("tile", F.inline(F.arrays_zip("node_id", "owns", *_COST_COLUMNS)))
    ]
    shared_costs, stale_tiles = _reconcile_shared_costs(cost_tables[0])
    while stale_tiles:
        pending_tiles = _get_tiles_with_updates(tiles, shared_costs, stale_tiles)
        improved = materialize(
            map_partition_arrays(pending_tiles, _propagate_updates, _TILE_COSTS_SCHEMA)
        )
        cost_tables.append(improved.drop("told"))
        shared_costs, stale_tiles = _reconcile_shared_costs(
            shared_costs.union(improved.where("told").drop("told"))
        )

    min_costs = (
        reduce(DataFrame.union, cost_tables)
        .where(F.col("hops") < math.inf)
        .groupBy("node_id")
        .agg(
            F.min("distance_m").alias("distance_m"),
            F.min("hops").cast("long").alias("hops"),
        )
    )
    return nodes.select("node_id").join(min_costs, "node_id", "left")


def _partition_arcs_by_tile(nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Emit each edge in both directions, range-partitioned into tiles by its source's Hilbert index."""
    indexed_nodes = with_hilbert_index(nodes.select("node_id", "lon", "lat"), "curve")
    edge_columns = (
        *EDGE_KEY,
        "length_m",
        "curve_lo",
        "curve_hi",
        is_boundary().alias("on_boundary"),
    )
    edges, n_edges = materialize_with_count(
        with_edge_lengths(build_edges(faces), indexed_nodes).select(*edge_columns)
    )
    n_tiles = compute_task_count(nodes.sparkSession, 2 * n_edges)
    source_hilbert_index = F.expr("if(node_id < neighbour, curve_lo, curve_hi)")
    return (
        to_directed_edges(edges)
        .repartitionByRange(n_tiles, source_hilbert_index, "node_id", "neighbour")
        .select(
            F.spark_partition_id(), "node_id", "neighbour", "length_m", "on_boundary"
        )
    )


def _reconcile_shared_costs(tile_costs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the minimum costs of each shared node, one row per tile, and the ids of stale tiles.

    A tile is stale and must be recomputed if another tile has a lower cost for a node that it owns.
    """
    node_window = Window.partitionBy("node_id")
    min_costs = {cost: F.min(cost).over(node_window) for cost in _COST_COLUMNS}
    is_stale = (F.col("distance_m") > min_costs["distance_m"]) | (
        F.col("hops") > min_costs["hops"]
    )
    reconciled = (
        tile_costs.repartition("node_id")
        .groupBy("tile", "node_id", "owns")
        .agg(*(F.min(cost).alias(cost) for cost in _COST_COLUMNS))
        .withColumns(
            {"behind": is_stale, "n_tiles": F.count("*").over(node_window), **min_costs}
        )
        .where(F.col("n_tiles") > 1)
    )
    stale_tiles = F.collect_set(F.when(F.col("owns") & F.col("behind"), F.col("tile")))
    shared_costs, metrics = materialize_with_metrics(reconciled, outdated=stale_tiles)
    return shared_costs.select("tile", "node_id", "owns", *_COST_COLUMNS), list(
        metrics["outdated"]
    )


def _get_tiles_with_updates(
    tiles: DataFrame, shared_costs: DataFrame, stale_tiles: list[int]
) -> DataFrame:
    """Return a two-row partition per stale tile: the stored tile, then its shared nodes' minimum costs."""
    update_columns = ("node_id", *_COST_COLUMNS)
    updates = (
        shared_costs.groupBy("tile")
        .agg(F.collect_list(F.struct(*update_columns)).alias("news"))
        .select("tile", *(f"news.{name}" for name in update_columns))
    )
    tile_ids_sql = ", ".join(map(str, stale_tiles))
    return (
        tiles.unionByName(updates, allowMissingColumns=True)
        .where(f"tile IN ({tile_ids_sql})")
        .repartitionById(
            len(stale_tiles),
            F.expr(f"int(array_position(array({tile_ids_sql}), tile)) - 1"),
        )
        .sortWithinPartitions(F.isnull("head"))
    )


def _compute_local_costs(
    tile: np.ndarray,
    node: np.ndarray,
    neighbour: np.ndarray,
    length: np.ndarray,
    on_boundary: np.ndarray,
) -> list:
    """Pack a tile's arcs into a single row, with the shortest-path costs within that tile."""
    ids, indices = np.unique(np.concatenate([node, neighbour]), return_inverse=True)
    src, dst = indices.astype(np.int32).reshape(2, -1)
    is_owned = np.bincount(src, minlength=len(ids)) > 0
    # Add a reverse arc for each arc leaving the tile. Otherwise a path along the tile's border
    # would need one iteration per crossing.
    exits_tile = ~is_owned[dst]
    tails = np.concatenate([src, dst[exits_tile]])
    order = np.argsort(tails)
    first_arc = np.searchsorted(tails[order], np.arange(len(ids) + 1)).astype(np.int32)
    heads = np.concatenate([dst, src[exits_tile]])[order]
    lengths = np.concatenate([length, length[exits_tile]])[order]

    initial_costs = np.full(len(ids), np.inf)
    boundary_nodes = src[on_boundary]
    costs = [
        _relax_costs(
            initial_costs,
            boundary_nodes,
            np.zeros(len(boundary_nodes)),
            first_arc,
            heads,
            weights,
        )
        for weights in (lengths, np.ones(len(heads)))
    ]
    return [
        tile[:1],
        *([array] for array in (ids, is_owned, *costs, first_arc, heads, lengths)),
    ]


def _propagate_updates(*columns: np.ndarray) -> list[np.ndarray]:
    """Apply cost updates to a stored tile and return the improved nodes; `told` flags shared nodes."""
    tile_row, update_row = zip(*columns)
    tile, ids, is_owned, distance, hops, first_arc, heads, lengths = tile_row
    _, shared_ids, _, shared_distance, shared_hops, *_ = update_row
    shared_indices = np.searchsorted(ids, shared_ids)
    new_distance = _relax_costs(
        distance, shared_indices, shared_distance, first_arc, heads, lengths
    )
    new_hops = _relax_costs(
        hops, shared_indices, shared_hops, first_arc, heads, np.ones(len(heads))
    )
    is_shared = np.bincount(shared_indices, minlength=len(ids)) > 0
    output_columns = (
        np.full(len(ids), tile),
        ids,
        is_owned,
        new_distance,
        new_hops,
        is_shared,
    )
    return [
        column[(new_distance < distance) | (new_hops < hops)]
        for column in output_columns
    ]


def _relax_costs(
    cost: np.ndarray,
    nodes: np.ndarray,
    candidate_costs: np.ndarray,
    first_arc: np.ndarray,
    heads: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Apply any lower candidate costs to `nodes`, relax arcs until convergence and return the costs."""
    cost = cost.copy()
    while (is_lower := candidate_costs < cost[nodes]).any():
        np.minimum.at(cost, nodes[is_lower], candidate_costs[is_lower])
        frontier = np.unique(nodes[is_lower])
        out_degrees = first_arc[frontier + 1] - first_arc[frontier]
        offsets = first_arc[frontier + 1] - out_degrees.cumsum()
        arcs = np.arange(out_degrees.sum()) + np.repeat(offsets, out_degrees)
        nodes = heads[arcs]
        candidate_costs = np.repeat(cost[frontier], out_degrees) + weights[arcs]
    return cost
