"""Range queries that select nodes and faces by longitude/latitude box."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.functions.boxes import Box
from shoalmesh.jobs import lookups
from shoalmesh.operators import overlay, ranges
from shoalmesh.operators.estimation import estimate_counts
from shoalmesh.operators.mesh import NODE_COLUMNS, with_corners
from shoalmesh.operators.reports import stacked
from shoalmesh.plans.scratch import resolve_output_dir
from shoalmesh.queries.shared_sql import (
    BOXES_CTE,
    IN_BOX_PREDICATE,
    IN_REGION_PREDICATE,
    RANGES_CTE,
    TRIANGLES_CTE,
    float32_down_sql,
    float32_up_sql,
)
from shoalmesh.regions import EXAMPLE_REGION, FULL_MESH, STANDARD_RANGES
from shoalmesh.sources.inputs import read_input, read_inputs
from shoalmesh.sources.store import TableStore

MAP_WINDOW = STANDARD_RANGES["B_small"]


def _float32_overlap_sql(west: str, south: str, east: str, north: str) -> str:
    return f"""{float32_up_sql(east)} >= {float32_down_sql("xmin")}
           AND {float32_down_sql(west)} <= {float32_up_sql("xmax")}
           AND {float32_up_sql(north)} >= {float32_down_sql("ymin")}
           AND {float32_down_sql(south)} <= {float32_up_sql("ymax")}"""


_IN_WIDENED_BOX = _float32_overlap_sql("lon", "lat", "lon", "lat")


def region_nodes(
    spark: SparkSession, data_dir: str, box: Box = EXAMPLE_REGION
) -> DataFrame:
    """Return the nodes whose lon and lat fall within a box, bounds inclusive."""
    return ranges.filter_nodes_in_box(read_input(spark, data_dir, "mesh_nodes"), box)


REGION_NODES_SQL = f"SELECT * FROM mesh_nodes WHERE {IN_REGION_PREDICATE}"


def region_nodes_bbox(
    spark: SparkSession, data_dir: str, box: Box = EXAMPLE_REGION
) -> DataFrame:
    """Return the nodes that match a box under the single-precision bounding-box predicate."""
    return ranges.filter_nodes_in_box(
        read_input(spark, data_dir, "mesh_nodes"), box, "bbox"
    )


REGION_NODES_BBOX_SQL = f"""
    WITH {RANGES_CTE}
    SELECT node_id, lon, lat FROM mesh_nodes JOIN ranges ON {_IN_WIDENED_BOX}
    WHERE range_name = 'C_hk_region'
"""


def region_nodes_intersects(
    spark: SparkSession, data_dir: str, box: Box = EXAMPLE_REGION
) -> DataFrame:
    """Return the nodes that intersect a box at full precision, accepting corners in any order."""
    return ranges.filter_nodes_in_box(
        read_input(spark, data_dir, "mesh_nodes"), box, "intersects"
    )


REGION_NODES_INTERSECTS_SQL = REGION_NODES_SQL


def standard_range_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the node ids of each standard range and the full mesh, and return counts by name.

    Rows are sorted by range name.
    """
    nodes = read_input(spark, data_dir, "mesh_nodes")
    return lookups.report_standard_ranges(nodes, resolve_output_dir(spark, output_dir))


STANDARD_RANGE_REPORT_SQL = f"""
    WITH {RANGES_CTE}
    SELECT range_name AS rng, count(node_id) AS n
    FROM ranges LEFT JOIN mesh_nodes ON {IN_BOX_PREDICATE} GROUP BY ALL ORDER BY rng
"""


def range_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes per standard range and filter method, plus the total for the full mesh."""
    return ranges.count_nodes_by_range_and_method(
        read_input(spark, data_dir, "mesh_nodes")
    )


RANGE_METHOD_COUNTS_SQL = f"""
    WITH {RANGES_CTE}
    SELECT range_name, method, count(node_id) FILTER (method = 'bbox' OR {IN_BOX_PREDICATE}) AS n_nodes
    FROM (SELECT *, unnest(if(isinf(xmin), ['full_table'], ['tabular', 'bbox', 'intersects']))
                    AS method FROM ranges)
    LEFT JOIN mesh_nodes ON {_IN_WIDENED_BOX} GROUP BY range_name, method
"""


def parse_range_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's string bounds into an envelope, flagging malformed or reversed ones."""
    parsed = ranges.build_request_envelopes(read_input(spark, data_dir, "range_boxes"))
    return parsed.select("box_id", "range_name", "status", "envelope.*")


PARSE_RANGE_BOXES_SQL = f"""
    WITH {BOXES_CTE}
    SELECT box_id, r.range_name,
           CASE WHEN reversed THEN 'reversed' WHEN NOT reversed THEN 'ok'
                ELSE 'malformed' END AS status,
           e.xmin, e.ymin, e.xmax, e.ymax, CASE WHEN reversed IS NOT NULL THEN 4326 END AS srid
    FROM range_boxes r LEFT JOIN envelopes e USING (box_id)
"""


def box_node_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested box to the nodes it contains."""
    return ranges.join_boxes_to_nodes(
        _boxes(spark, data_dir), read_input(spark, data_dir, "mesh_nodes")
    )


BOX_NODE_JOIN_SQL = f"WITH {BOXES_CTE} SELECT box_id, node_id FROM boxes JOIN mesh_nodes ON {IN_BOX_PREDICATE}"


def box_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes in each requested box under each of the three filter methods."""
    return ranges.count_box_nodes_by_method(
        _boxes(spark, data_dir), read_input(spark, data_dir, "mesh_nodes")
    )


BOX_METHOD_COUNTS_SQL = f"WITH {BOXES_CTE} " + " UNION ALL ".join(
    f"""SELECT box_id, '{method}' AS method, range_name, count(node_id) AS n_nodes
        FROM {table} LEFT JOIN mesh_nodes ON {predicate} GROUP BY ALL"""
    for method, table, predicate in (
        ("tabular", "boxes", IN_BOX_PREDICATE),
        ("intersects", "envelopes", IN_BOX_PREDICATE),
        ("bbox", "envelopes", _IN_WIDENED_BOX),
    )
)


def box_method_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (box, node) pairs on which the three filter methods disagree, with the cause."""
    nodes = read_input(spark, data_dir, "mesh_nodes")
    return ranges.find_method_disagreements(_boxes(spark, data_dir), nodes)


BOX_METHOD_DISAGREEMENTS_SQL = f"""
    WITH {BOXES_CTE}
    SELECT box_id, node_id, lon, lat, if({IN_BOX_PREDICATE}, 'reversed_bounds', 'float_margin') AS cause
    FROM envelopes JOIN mesh_nodes ON {_IN_WIDENED_BOX}
    WHERE reversed OR cause = 'float_margin'
"""


def box_face_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested box to the faces it intersects, flagging those it fully contains."""
    return overlay.join_boxes_to_faces(
        _boxes(spark, data_dir), _load_triangles(spark, data_dir)
    )


_BOX_CORNERS = ("xmin", "ymin"), ("xmax", "ymin"), ("xmax", "ymax"), ("xmin", "ymax")

_NEAR_BOXES = f"""{BOXES_CTE}, {TRIANGLES_CTE},
    near AS (
        SELECT * FROM envelopes JOIN triangles
        ON west <= xmax AND east >= xmin AND south <= ymax AND north >= ymin)"""

# A triangle edge intersects the box if their bounding boxes overlap and the box's corners
# are not all strictly on the same side of the edge.
_SIDE_MEETS_BOX = " OR ".join(
    f"""(least(x{p}, x{q}) <= xmax AND greatest(x{p}, x{q}) >= xmin
         AND least(y{p}, y{q}) <= ymax AND greatest(y{p}, y{q}) >= ymin AND abs("""
    + " + ".join(
        f"sign((x{q} - x{p}) * ({y} - y{p}) - ({x} - x{p}) * (y{q} - y{p}))"
        for x, y in _BOX_CORNERS
    )
    + ") < 4)"
    for p, q in ("ab", "bc", "ca")
)

BOX_FACE_JOIN_SQL = f"""
    WITH {_NEAR_BOXES}
    SELECT box_id, face_id,
           west >= xmin AND east <= xmax AND south >= ymin AND north <= ymax AS wholly_inside
    FROM near
    WHERE {_SIDE_MEETS_BOX}
       OR abs(sign((xb - xa) * (ymin - ya) - (xmin - xa) * (yb - ya))
            + sign((xc - xb) * (ymin - yb) - (xmin - xb) * (yc - yb))
            + sign((xa - xc) * (ymin - yc) - (xmin - xc) * (ya - yc))) = 3
"""


def box_mesh_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mesh coverage of each requested box, clipping faces to the box."""
    return overlay.compute_box_coverage(
        _boxes(spark, data_dir), _load_triangles(spark, data_dir)
    )


def _ring_edges_sql(vertices_table: str) -> str:
    """Build SQL that pairs each ring vertex (i, x, y) with the next vertex (x2, y2)."""
    return f"""
        SELECT *, coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
               coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
        FROM {vertices_table} WINDOW ring AS (PARTITION BY box_id, face_id ORDER BY i)"""


def _clip_sql(vertices_table: str, depth: str, next_depth: str) -> str:
    """Build SQL that clips rings to the half-plane where the signed distance `depth` is >= 0."""
    return f"""
        WITH sides AS MATERIALIZED (
            SELECT *, {depth} AS d, {next_depth} AS d2 FROM ({_ring_edges_sql(vertices_table)}))
        SELECT box_id, face_id, width, height, 2 * i AS i, x, y FROM sides WHERE d >= 0
        UNION ALL
        SELECT box_id, face_id, width, height, 2 * i + 1,
               x + (x2 - x) * d / (d - d2), y + (y2 - y) * d / (d - d2)
        FROM sides WHERE d * d2 < 0"""


BOX_MESH_AREA_SQL = f"""
    WITH {_NEAR_BOXES},
    rings AS (
        SELECT box_id, face_id, greatest(xmin, west) AS x0, greatest(ymin, south) AS y0,
               xmax - x0 AS width, ymax - y0 AS height, unnest([1, 2, 3]) AS i,
               unnest([xa, xb, xc]) - x0 AS x, unnest([ya, yb, yc]) - y0 AS y
        FROM near WHERE turn <> 0),
    cut_west AS ({_clip_sql("rings", "x", "x2")}),
    cut_south AS ({_clip_sql("cut_west", "y", "y2")}),
    cut_east AS ({_clip_sql("cut_south", "width - x", "width - x2")}),
    cut_north AS ({_clip_sql("cut_east", "height - y", "height - y2")}),
    pieces AS (
        SELECT box_id, face_id, abs(sum((x - x2) * (y + y2))) / 2 AS area
        FROM ({_ring_edges_sql("cut_north")}) GROUP BY ALL),
    covered AS (SELECT box_id, sum(area) AS area FROM pieces GROUP BY ALL)
    SELECT box_id, (xmax - xmin) * (ymax - ymin) AS box_area, coalesce(area, 0) AS mesh_area,
           mesh_area / nullif(box_area, 0) AS covered_share
    FROM envelopes LEFT JOIN covered USING (box_id)
"""


def cluster_nodes_by_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nodes clustered by location, then query that table for each standard range."""
    nodes = read_input(spark, data_dir, "mesh_nodes")
    with TableStore(spark, output_dir).transaction() as txn:
        clustered = lookups.cluster_nodes(txn, nodes).select(*NODE_COLUMNS)
    nodes_by_range = {
        name: ranges.filter_nodes_in_box(clustered, box)
        for name, box in STANDARD_RANGES.items()
    }
    return stacked({**nodes_by_range, FULL_MESH: clustered}, "range_name")


CLUSTER_NODES_BY_LOCATION_SQL = f"""
    WITH {RANGES_CTE} SELECT range_name, node_id, lon, lat FROM ranges JOIN mesh_nodes ON {IN_BOX_PREDICATE}
"""


def range_scan_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate files, bytes and rows scanned per standard range, before and after clustering."""
    nodes = read_input(spark, data_dir, "mesh_nodes")
    with TableStore(spark, output_dir).transaction() as txn:
        layouts = {"as_given": nodes, "by_location": lookups.cluster_nodes(txn, nodes)}
    return stacked(
        {name: ranges.estimate_scan_costs(df) for name, df in layouts.items()}, "layout"
    )


def cluster_faces_by_location(
    spark: SparkSession,
    data_dir: str,
    box: Box = MAP_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the faces clustered by location, and return bounding boxes overlapping a viewport."""
    faces, nodes = read_inputs(spark, data_dir, "mesh_faces", "mesh_nodes")
    with TableStore(spark, output_dir).transaction() as txn:
        clustered = lookups.cluster_faces(txn, faces, nodes)
    return lookups.faces_in_window(clustered, box).select("face_id", "geom.bbox.*")


CLUSTER_FACES_BY_LOCATION_SQL = f"""
    WITH {RANGES_CTE}, {TRIANGLES_CTE}
    SELECT face_id, west AS xmin, south AS ymin, east AS xmax, north AS ymax
    FROM triangles JOIN ranges ON {_float32_overlap_sql("west", "south", "east", "north")}
    WHERE range_name = 'B_small'
"""


def estimate_box_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a node histogram and use it to estimate the node count of each requested box."""
    nodes = read_input(spark, data_dir, "mesh_nodes")
    histogram = lookups.write_node_histogram(
        nodes, resolve_output_dir(spark, output_dir)
    )
    return estimate_counts(_boxes(spark, data_dir), histogram)


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.get_valid_boxes(read_input(spark, data_dir, "range_boxes"))


def _load_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_corners(*read_inputs(spark, data_dir, "mesh_faces", "mesh_nodes"))
