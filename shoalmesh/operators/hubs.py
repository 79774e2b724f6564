"""Find candidate face overlaps around hubs: high-degree vertex positions shared by many faces.

All bounding boxes around a hub intersect, so a grid join would degenerate into a cross join of its
faces. However, each face covers an angular sector as seen from the hub, and two faces can only
overlap if their sectors do. The join therefore uses sectors instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, Box, union_extent
from shoalmesh.functions.triangles import FACE
from shoalmesh.plans.grid import join_intersecting_boxes
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.scratch import materialize, materialize_with_count

HUB_KEY = ["hub_x", "hub_y"]

_MAX_NON_HUB_DEGREE = 64
# Sectors are padded by this many degrees to allow for floating-point rounding.
_MARGIN_DEG = 1e-10
_FAN, _SECTOR, _VIEW = (
    Box.named(prefix) for prefix in ("fan_", "sector_", "other_sector_")
)


def with_hubs(faces: DataFrame) -> DataFrame | None:
    """Add each face's highest-degree hub as nullable `HUB_KEY` columns. Return None if there are no hubs."""
    corners = faces.selectExpr(
        "face_id", "stack(3, xa, ya, xb, yb, xc, yc) AS (hub_x, hub_y)"
    )
    degrees = corners.groupBy(*HUB_KEY).count()
    hubs, n_hubs = materialize_with_count(
        degrees.where(F.col("count") > _MAX_NON_HUB_DEGREE)
    )
    if not n_hubs:
        return None
    max_degree_hub = F.max(F.struct("count", *HUB_KEY))
    hubs_by_face = lookup_join(corners, hubs, HUB_KEY, "inner").groupBy("face_id")
    face_hubs = hubs_by_face.agg(
        *(max_degree_hub[name].alias(name) for name in HUB_KEY)
    )
    return materialize(faces.join(face_hubs, "face_id", "left"))


def find_hub_candidate_pairs(faces: DataFrame) -> DataFrame:
    """Pair each hub face with every other face that may overlap it, in columns prefixed `other_`.

    `faces` is the output of `with_hubs`, with bounding boxes. The result may contain duplicate pairs.
    """
    hub_faces = faces.dropna(subset=HUB_KEY)
    fan_bounds = materialize(
        hub_faces.groupBy(*HUB_KEY).agg(*union_extent(BOUNDS).aliased("fan_"))
    )
    candidates = _with_sector(
        join_intersecting_boxes(faces.drop(*HUB_KEY), BOUNDS, fan_bounds, _FAN).drop(
            *_FAN
        )
    )
    other_faces = candidates.toDF(
        *(name if name in HUB_KEY else f"other_{name}" for name in candidates.columns)
    )
    pairs = join_intersecting_boxes(
        _with_sector(hub_faces), _SECTOR, other_faces, _VIEW, HUB_KEY
    )
    return pairs.where("face_id != other_face_id")


def _with_sector(faces: DataFrame) -> DataFrame:
    """Add each face's sector around its hub as a zero-height box, in two rows if it wraps at 180 degrees."""
    east, north = (
        F.col(f"{axis}a")
        + F.col(f"{axis}b")
        + F.col(f"{axis}c")
        - 3 * F.col(f"hub_{axis}")
        for axis in "xy"
    )

    def angle_from_centroid(x: str, y: str) -> Column:
        dx = F.col(x) - F.col("hub_x")
        dy = F.col(y) - F.col("hub_y")
        return F.degrees(F.atan2(east * dy - north * dx, east * dx + north * dy))

    corner_angles = [angle_from_centroid(*corner) for corner in FACE]
    is_full_circle = "(last - first > 179 OR last = first)"
    return materialize(
        faces.drop(*BOUNDS)
        .withColumn("middle", F.degrees(F.atan2(north, east)))
        .withColumns(
            {"first": F.least(*corner_angles), "last": F.greatest(*corner_angles)}
        )
        .withColumn("lap", F.explode(F.array(F.lit(-360), F.lit(0), F.lit(360))))
        .selectExpr(
            "* EXCEPT (middle, first, last, lap)",
            f"lap + if({is_full_circle}, -180, middle + first - {_MARGIN_DEG}) AS sector_xmin",
            "0D AS sector_ymin",
            f"lap + if({is_full_circle}, 180, middle + last + {_MARGIN_DEG}) AS sector_xmax",
            "0D AS sector_ymax",
        )
        .where("sector_xmin < 180 AND sector_xmax > -180")
    )
