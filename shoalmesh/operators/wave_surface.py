"""Wave height interpolated over the triangular mesh: area-weighted means, contours and rasters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.boxes import BOUNDS, in_range
from shoalmesh.functions.triangles import FACE, VertexColumns
from shoalmesh.operators.fields import HIGH_WAVES_M
from shoalmesh.operators.mesh import (
    CORNERS,
    POSITION_ALIASES,
    VERTICES,
    join_vertex_attributes,
    has_distinct_vertices,
)
from shoalmesh.plans.limits import repartition_by_row_count
from shoalmesh.plans.scratch import materialize, materialize_with_metrics

CONTOUR_LEVELS_M = (1, 2, 3, 4, 6)

# Each node's values are shuffled in blocks of 2**8 consecutive time ids.
_BLOCK_BITS = 8


def join_face_heights(
    values: DataFrame, faces: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Join faces to their vertex heights (hs_a, hs_b, hs_c) at each time_id where all three exist.

    The result includes the corner coordinates and `area`. Faces are joined to blocks of values,
    which are exploded into time steps only after the last shuffle. Vertices are joined in order
    of increasing series length, so a long series is not duplicated for every adjacent face.
    """
    blocks, n_values = _build_series_blocks(values, nodes)
    series_lengths = materialize(blocks.groupBy("node_id").agg(F.sum("n").alias("n")))
    vertices_by_length = F.sort_array(
        F.array(
            *(
                F.expr(f"struct(n_{corner} AS n, node_{corner} AS id)")
                for corner in CORNERS
            )
        )
    )
    join_order = range(3)
    n_rows = n_values + faces.count()
    joined = (
        join_vertex_attributes(faces, series_lengths, {"n": "n_"})
        .withColumns({f"node_{i}": vertices_by_length[i]["id"] for i in join_order})
        .withColumns(
            {
                f"turn_{corner}": _vertex_join_order(vertex)
                for corner, vertex in zip(CORNERS, VERTICES)
            }
        )
    )
    for i in join_order:
        join_keys = [f"node_{i}", "block"] if i else ["node_0"]
        aliased_cols = (
            f"{name} AS {name}_{i}" for name in ("x", "y", "steps", "heights")
        )
        vertex_blocks = blocks.selectExpr(
            f"node_id AS node_{i}", "block", *aliased_cols
        )
        joined = joined.join(
            repartition_by_row_count(vertex_blocks, n_rows, *join_keys).hint("merge"),
            join_keys,
        )

    step_indexes = {
        f"at_{i}": F.expr(f"int(array_position(steps_{i}, step)) - 1") for i in (1, 2)
    }
    corner_cols = {
        f"{prefix}{corner}": F.expr(
            f"CASE turn_{corner} WHEN 0 THEN {source}_0 WHEN 1 THEN {source}_1 ELSE {source}_2 END"
        )
        for prefix, source in (("x", "x"), ("y", "y"), ("hs_", "hs"))
        for corner in CORNERS
    }
    return (
        joined.select("*", F.posexplode("steps_0").alias("at_0", "step"))
        .withColumns(step_indexes)
        .where("at_1 >= 0 AND at_2 >= 0")
        .withColumns({f"hs_{i}": F.get(f"heights_{i}", f"at_{i}") for i in join_order})
        .withColumns(corner_cols)
        .select(
            *faces.columns,
            *FACE.column_names(),
            triangles.area().alias("area"),
            (F.shiftleft("block", _BLOCK_BITS) + F.col("step")).alias("time_id"),
            *(f"hs_{corner}" for corner in CORNERS),
        )
    )


def compute_surface_means(
    values: DataFrame, faces: DataFrame, nodes: DataFrame, high_m: float = HIGH_WAVES_M
) -> DataFrame:
    """Compute the area-weighted mean height and the high-wave area per time step.

    A face counts towards `high_area` only if all three vertices are at or above `high_m`.
    """
    all_high = F.least("hs_a", "hs_b", "hs_c") >= high_m
    return (
        join_face_heights(values, faces, nodes)
        .where("area > 0")
        .groupBy("time_id")
        .agg(
            F.count("*").alias("n_faces"),
            F.sum("area").alias("total_area"),
            F.expr("sum(area * (hs_a + hs_b + hs_c) / 3) / sum(area)").alias("mean_hs"),
            F.sum(F.when(all_high, F.col("area")).otherwise(0.0)).alias("high_area"),
        )
    )


def extract_contour_segments(
    values: DataFrame,
    faces: DataFrame,
    nodes: DataFrame,
    levels: Sequence[float] = CONTOUR_LEVELS_M,
) -> DataFrame:
    """Return one contour segment per time step, face and level that crosses the face.

    The endpoints lie on the two edges that straddle the level, in the order ab, bc, ca.
    """

    def interpolate_sql(axis: str, p: str, q: str) -> str:
        return f"{axis}{p} + ({axis}{q} - {axis}{p}) * ((level_m - hs_{p}) / (hs_{q} - hs_{p}))"

    def endpoint(axis: str, p: str, q: str) -> Column:
        is_crossed = f"(hs_{p} >= level_m) != (hs_{q} >= level_m)"
        return F.expr(
            f"if({is_crossed}, {interpolate_sql(axis, p, q)}, {interpolate_sql(axis, 'b', 'c')})"
        )

    crossed_faces = (
        join_face_heights(values, faces.where(has_distinct_vertices()), nodes)
        .withColumn("level_m", F.explode(F.lit(list(levels))))
        .where(
            "least(hs_a, hs_b, hs_c) < level_m AND level_m <= greatest(hs_a, hs_b, hs_c)"
        )
    )
    return crossed_faces.select(
        "time_id",
        "face_id",
        "level_m",
        endpoint("x", "a", "b").alias("lon1"),
        endpoint("y", "a", "b").alias("lat1"),
        endpoint("x", "c", "a").alias("lon2"),
        endpoint("y", "c", "a").alias("lat2"),
    )


def rasterize_peak_heights(
    values: DataFrame, faces: DataFrame, nodes: DataFrame, cells_per_degree: int = 16
) -> DataFrame:
    """Interpolate each node's maximum hs to the cell centres of a regular grid.

    Each face is exploded into the cell centres in its bounding box, which avoids a spatial join.
    Where faces overlap, the one with the lowest face_id is used.
    """

    def explode_cell_indexes(min_col: str, max_col: str) -> Column:
        first = F.ceil(F.col(min_col) * cells_per_degree - 0.5)
        last = F.floor(F.col(max_col) * cells_per_degree - 0.5)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    peaks = nodes.join(
        values.groupBy("node_id").agg(F.max("hs").alias("peak")), "node_id"
    )
    weights = triangles.barycentric_weights(VertexColumns("lon", "lat"))
    height = sum(
        weight * F.col(f"peak_{corner}") for weight, corner in zip(weights, CORNERS)
    )
    return (
        join_vertex_attributes(
            faces, materialize(peaks), {**POSITION_ALIASES, "peak": "peak_"}
        )
        .select("*", *triangles.bounds().aliased())
        .withColumn("grid_x", explode_cell_indexes("xmin", "xmax"))
        .withColumn("grid_y", explode_cell_indexes("ymin", "ymax"))
        .withColumn("lon", (F.col("grid_x") + 0.5) / cells_per_degree)
        .withColumn("lat", (F.col("grid_y") + 0.5) / cells_per_degree)
        .where(
            in_range("lon", "lat", BOUNDS)
            & triangles.holds(VertexColumns("lon", "lat"))
        )
        .groupBy("grid_x", "grid_y")
        .agg(
            F.min("face_id").alias("face_id"),
            F.min_by(height, "face_id").alias("peak_hs"),
        )
    )


def _build_series_blocks(values: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
    """Group values by node and time block, returning the blocks and the total value count.

    Each row has the node's coordinates, the arrays `steps` and `heights`, and their length `n`.
    """
    step = F.col("time_id").bitwiseAND(2**_BLOCK_BITS - 1).cast("short").alias("step")
    blocks, metrics = materialize_with_metrics(
        values.groupBy("node_id", F.shiftright("time_id", _BLOCK_BITS).alias("block"))
        .agg(F.collect_list(F.struct(step, "hs")).alias("series"))
        .join(nodes.selectExpr("node_id", "lon AS x", "lat AS y"), "node_id")
        .selectExpr(
            "*", "size(series) AS n", "series.step AS steps", "series.hs AS heights"
        )
        .drop("series"),
        n_values=F.sum("n"),
    )
    return blocks, metrics["n_values"] or 0


def _vertex_join_order(vertex: str) -> Column:
    return F.expr(f"CASE {vertex} WHEN node_0 THEN 0 WHEN node_1 THEN 1 ELSE 2 END")
