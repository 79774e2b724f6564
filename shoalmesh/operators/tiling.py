"""Spatial partitioning and downsampling of nodes for maps, storage and parallel processing."""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoalmesh.operators.mesh import NODE_COLUMNS
from shoalmesh.plans.joins import drop_nulls
from shoalmesh.plans.limits import limit, compute_task_count
from shoalmesh.plans.ordering import assign_row_numbers

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


class _TileSplit(NamedTuple):
    """A tile's split point: the last node of its first half, ordered by `axis` and node_id."""

    axis: str
    coordinate: float
    node_id: int


def build_density_pyramid(nodes: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Return node counts and mean positions per 2**-zoom degree cell, for zoom 0 to `max_zoom`.

    Only the finest zoom level is computed from the nodes; coarser levels are rolled up from it.
    """
    finest_cells = nodes.groupBy(*_cell_columns(2**max_zoom)).agg(
        F.count("*").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat")
    )
    parent_cell_cols = (
        F.expr(f"shiftright(cell_{axis}, {max_zoom} - zoom) AS cell_{axis}")
        for axis in "xy"
    )
    return (
        finest_cells.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .groupBy("zoom", *parent_cell_cols)
        .agg(
            F.sum("n").alias("n_nodes"),
            (F.sum("lon") / F.sum("n")).alias("mean_lon"),
            (F.sum("lat") / F.sum("n")).alias("mean_lat"),
        )
    )


def sample_per_cell(
    nodes: DataFrame, max_per_cell: int = 20, cells_per_degree: int = 16, seed: int = 0
) -> DataFrame:
    """Sample up to `max_per_cell` nodes per cell; `weight` is how many nodes each one represents.

    Nodes are ranked by a hash of their id and the seed, so row order does not matter. Spark keeps
    only each task's top-ranked rows before the shuffle, so dense cells do not cause skew.
    """
    cell_key = ["cell_x", "cell_y"]
    nodes_with_cell = nodes.select(*NODE_COLUMNS, *_cell_columns(cells_per_degree))
    sample_window = Window.partitionBy(*cell_key).orderBy(
        F.xxhash64(F.lit(seed), "node_id"), "node_id"
    )
    sampled = nodes_with_cell.withColumn(
        "lot", F.row_number().over(sample_window)
    ).where(F.col("lot") <= max_per_cell)
    weight = F.col("count") / F.least("count", F.lit(max_per_cell))
    cell_counts = nodes_with_cell.groupBy(*cell_key).count()
    return sampled.join(cell_counts, cell_key).select(
        *nodes_with_cell.columns, weight.alias("weight")
    )


def assign_balanced_tiles(nodes: DataFrame, depth: int = 6) -> DataFrame:
    """Return each node's `tile_no` and `tile_size` after bisecting the mesh `depth` times.

    Tile t is split at the exact median of its longer side into 2t and 2t + 1. While tiles are too
    large for one task, the nodes are only scanned: one split point per tile is collected and
    compiled into a SQL expression. Smaller tiles are shuffled once and split by window functions.
    """
    spark = nodes.sparkSession
    nodes = drop_nulls(nodes, NODE_COLUMNS)
    splits: dict[int, _TileSplit] = {}
    tile_sizes = {1: nodes.count()}
    scan_depth = min(
        depth, math.ceil(math.log2(compute_task_count(spark, tile_sizes[1])))
    )
    for _ in range(scan_depth):
        median_ranks = {
            tile: (size + 1) // 2 for tile, size in tile_sizes.items() if size > 1
        }
        splits |= _find_median_splits(
            nodes.withColumn("tile", F.expr(_build_tile_sql(splits))), median_ranks
        )
        for tile, left_size in median_ranks.items():
            tile_sizes[2 * tile], tile_sizes[2 * tile + 1] = (
                left_size,
                tile_sizes.pop(tile) - left_size,
            )

    tiled = nodes.withColumn("tile", F.expr(_build_tile_sql(splits))).withColumn(
        "tile_no", F.col("tile")
    )
    if scan_depth == depth:
        tiled = tiled.join(
            _broadcast_tile_lookup(spark, "tile_size", tile_sizes), "tile"
        )
    for _ in range(depth - scan_depth):
        tiled = _bisect_tiles_in_task(tiled)
    return tiled.select("node_id", "tile_no", "tile_size")


def _bisect_tiles_in_task(tiled: DataFrame) -> DataFrame:
    partition_sql = "PARTITION BY tile, tile_no"
    width, height = (
        f"max({axis}) OVER ({partition_sql}) - min({axis}) OVER ({partition_sql})"
        for axis in ("lon", "lat")
    )
    in_second_half = f"int(row_number() OVER ({partition_sql} ORDER BY along, node_id) > (n + 1) div 2)"
    return (
        tiled.withColumn("n", F.expr(f"count(*) OVER ({partition_sql})"))
        .withColumn("along", F.expr(f"if({width} >= {height}, lon, lat)"))
        .withColumn("in_second", F.expr(in_second_half))
        .selectExpr(
            *NODE_COLUMNS,
            "tile",
            "if(n > 1, 2 * tile_no + in_second, tile_no) AS tile_no",
            "(n + 1 - in_second) div 2 AS tile_size",
        )
    )


def _find_median_splits(
    nodes: DataFrame, median_ranks: dict[int, int]
) -> dict[int, _TileSplit]:
    """Find each tile's split point: the node at the given rank along its longer side.

    Approximate percentiles bound the median, and only the nodes within those bounds are sorted.
    """
    spark = nodes.sparkSession
    quantiles = [0.5 - 3 / _PERCENTILE_ACCURACY, 0.5 + 3 / _PERCENTILE_ACCURACY]
    median_bounds = (
        nodes.groupBy("tile")
        .agg(
            F.expr("max(lon) - min(lon) >= max(lat) - min(lat) AS wide"),
            *(
                F.percentile_approx(axis, quantiles, _PERCENTILE_ACCURACY).alias(axis)
                for axis in ("lon", "lat")
            ),
        )
        .selectExpr(
            "tile",
            "wide",
            "if(wide, lon, lat)[0] AS low",
            "if(wide, lon, lat)[1] AS high",
        )
        .toArrow()
    )
    with_bounds = nodes.join(F.broadcast(spark.createDataFrame(median_bounds)), "tile")
    with_bounds = with_bounds.withColumn("along", F.expr("if(wide, lon, lat)")).where(
        "along <= high"
    )
    counts = (
        with_bounds.groupBy("tile")
        .agg(F.expr("count_if(along < low)"), F.count("*"))
        .collect()
    )
    target_ranks = {
        tile: median_ranks[tile] - n_below
        for tile, n_below, _ in counts
        if tile in median_ranks
    }
    candidate_counts = {
        tile: n_up_to_high - n_below for tile, n_below, n_up_to_high in counts
    }

    candidates = with_bounds.where("along >= low").select(
        "tile", "wide", "along", "node_id"
    )
    if max(candidate_counts.values()) <= limit(spark, "taskRows"):
        tile_window = Window.partitionBy("tile").orderBy("along", "node_id")
        ranked = candidates.withColumn("rank", F.row_number().over(tile_window))
    else:
        ranked, _ = assign_row_numbers(candidates, ["tile", "along", "node_id"], "rank")
        for tile in target_ranks:
            target_ranks[tile] += (
                sum(
                    n for other_tile, n in candidate_counts.items() if other_tile < tile
                )
                - 1
            )
    return {
        row.tile: _TileSplit("lon" if row.wide else "lat", row.along, row.node_id)
        for row in ranked.join(
            _broadcast_tile_lookup(spark, "rank", target_ranks), ["tile", "rank"]
        ).collect()
    }


def _build_tile_sql(splits: dict[int, _TileSplit], tile: int = 1) -> str:
    if not splits:
        # Avoid a literal: a constant join key would be planned as a nested loop join.
        return f"if(node_id IS NULL, NULL, {tile}L)"
    if tile not in splits:
        return f"{tile}L"
    axis, coordinate, node_id = splits[tile]
    in_first_half = (
        f"if({axis} = {coordinate!r}D, node_id <= {node_id}L, {axis} < {coordinate!r}D)"
    )
    return f"if({in_first_half}, {_build_tile_sql(splits, 2 * tile)}, {_build_tile_sql(splits, 2 * tile + 1)})"


def _broadcast_tile_lookup(
    spark: SparkSession, value_col: str, values_by_tile: dict[int, int]
) -> DataFrame:
    table = pa.table(
        {"tile": list(values_by_tile), value_col: list(values_by_tile.values())}
    )
    return F.broadcast(spark.createDataFrame(table))


def _cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col("lon") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("lat") * cells_per_degree).alias("cell_y"),
    ]
