"""Point-in-polygon joins."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS
from shoalmesh.functions.geometry import make_polygon, polygon_bounds
from shoalmesh.operators.validation import polygon_checks
from shoalmesh.plans.grid import join_points_to_boxes
from shoalmesh.plans.joins import join_with_known_right_count
from shoalmesh.plans.scratch import materialize, materialize_with_count

_POINTS_PER_BAND = 4
_MAX_BANDS = 1024


class ZoneIndex:
    """A reusable point-in-polygon index over the valid polygons of a zone table.

    Each zone is split into horizontal bands, and its edges are indexed by the bands they overlap.
    A point in a zone's bounding box is tested only against the few edges in its band, regardless
    of the ring's length.
    """

    def __init__(self, zones: DataFrame):
        is_valid = ~reduce(operator.or_, polygon_checks().values())
        n_bands = F.least(F.ceil(F.size("ring") / _POINTS_PER_BAND), F.lit(_MAX_BANDS))
        bbox = polygon_bounds(make_polygon("ring")).aliased()
        rings = materialize(
            zones.where(is_valid).select(
                "zone_id", "ring", *bbox, n_bands.alias("n_bands")
            )
        )
        self._boxes = rings.drop("ring")
        self._sides, self._n_sides = materialize_with_count(
            _explode_sides_by_band(rings)
        )

    def holding(self, points: DataFrame) -> DataFrame:
        """Join each point to the `zone_id` of every zone that contains it, boundary included.

        Containment uses the even-odd rule in planar degrees. `points` must have distinct, narrow
        rows with lon and lat columns.
        """
        candidates = join_points_to_boxes(points, self._boxes).withColumn(
            "band", _band_index("lat")
        )
        candidates = candidates.drop(*BOUNDS, "n_bands")
        # Edges are oriented upward, so the cross product is positive for points west of the edge.
        cross_product = F.expr("(x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1)")
        on_edge = (cross_product == 0) & F.col("lon").between(
            F.least("x1", "x2"), F.greatest("x1", "x2")
        )
        ray_crosses_edge = (cross_product > 0) & (F.col("lat") < F.col("y2"))
        return (
            join_with_known_right_count(
                candidates, self._sides, self._n_sides, ["zone_id", "band"]
            )
            .where(
                F.col("lat").between(F.col("y1"), F.col("y2"))
                & (on_edge | ray_crosses_edge)
            )
            .groupBy("zone_id", *points.columns)
            .agg((F.bool_or(on_edge) | (F.count("*") % 2 == 1)).alias("held"))
            .where("held")
            .drop("held")
        )


def deduplicate_shapes(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one zone per distinct polygon, and a mapping from `zone_id` to `shape_id`.

    `shape_id` is the id of the zone retained for that polygon.
    """
    polygon_cols = ["geom_kind", "srid", "ring"]
    shapes = materialize(
        zones.groupBy(*polygon_cols).agg(F.min("zone_id").alias("zone_id"))
    )
    # Rings are variable-width, so force a sort-merge join rather than risk a broadcast.
    shape_lookup = shapes.withColumnRenamed("zone_id", "shape_id").hint("merge")
    return shapes, materialize(
        zones.join(shape_lookup, polygon_cols).select("zone_id", "shape_id")
    )


def _explode_sides_by_band(rings: DataFrame) -> DataFrame:
    """Return one row per edge and band it overlaps, with the lower endpoint as (x1, y1)."""
    n_edges = F.size("ring") - 1
    edges = F.arrays_zip(
        F.slice("ring", 1, n_edges).alias("p"), F.slice("ring", 2, n_edges).alias("q")
    )
    upward_edge = F.expr("if(p.y <= q.y, array(p, q), array(q, p))")
    return (
        rings.select("zone_id", "ymin", "ymax", "n_bands", F.inline(edges))
        .withColumns(
            {f"{axis}{i + 1}": upward_edge[i][axis] for i in (0, 1) for axis in "xy"}
        )
        .withColumn("band", F.explode(F.sequence(_band_index("y1"), _band_index("y2"))))
        .select("zone_id", "band", "x1", "y1", "x2", "y2")
    )


def _band_index(y: str) -> Column:
    return F.expr(f"floor(coalesce(try_divide({y} - ymin, ymax - ymin), 0D) * n_bands)")
