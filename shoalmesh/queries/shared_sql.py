"""DuckDB SQL expressions, predicates and CTEs shared across queries."""

from shoalmesh.regions import FULL_MESH, STANDARD_RANGES


def valid_measure_sql(column: str) -> str:
    """Build SQL that returns the column's value if finite and non-negative, otherwise null."""
    return f"(CASE WHEN isfinite({column}) AND {column} >= 0 THEN {column} END)"


def float32_down_sql(value: str) -> str:
    """Build SQL that rounds a value down to the nearest 32-bit float."""
    nearest = f"({value})::FLOAT"
    return f"if({nearest}::DOUBLE > {value}, nextafter({nearest}, '-inf'::FLOAT), {nearest})"


def float32_up_sql(value: str) -> str:
    """Build SQL that rounds a value up to the nearest 32-bit float."""
    return f"(-{float32_down_sql(f'(-({value}))')})"


def distance_m_sql(left_alias: str, right_alias: str) -> str:
    """Build SQL for the haversine distance in metres between the lon/lat of two table aliases."""
    return f"""(2 * 6371008.8 * asin(sqrt(least(1,
        pow(sin(radians({right_alias}.lat - {left_alias}.lat) / 2), 2)
        + cos(radians({left_alias}.lat)) * cos(radians({right_alias}.lat))
          * pow(sin(radians({right_alias}.lon - {left_alias}.lon) / 2), 2)))))"""


def to_utc_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def zone_members_ctes(points_table: str, id_column: str) -> str:
    """Build CTEs ending in `members`, a point-in-polygon join of a table to the valid zones."""
    return f"""
    zones AS (
        SELECT zone_id, ring, [p.x FOR p IN ring] AS xs FROM sea_zones
        WHERE geom_kind = 'Polygon' AND srid = 4326 AND len(ring) >= 4 AND ring[1] = ring[-1]
          AND len([p FOR p IN ring IF isfinite(p.x) AND isfinite(p.y)]) = len(ring)),
    zone_sides AS (
        SELECT zone_id, list_min(xs) AS west, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2
        FROM (SELECT zone_id, xs, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM zones)),
    members AS (
        SELECT zone_id, {id_column}
        FROM zone_sides JOIN {points_table} ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
        WHERE lon >= west
        GROUP BY ALL
        HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                       AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
            OR count(*) FILTER ((y1 > lat) <> (y2 > lat)
                                AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1)"""


def _parse_bound_sql(bound: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({bound} AS DOUBLE)"
    return f"if(regexp_full_match({bound}, '{number_pattern}') AND isfinite({value}), {value}, NULL)"


IN_REGION_PREDICATE = (
    "lon BETWEEN 113.650220 AND 114.659994 AND lat BETWEEN 22.030046 AND 22.699814"
)

IN_BOX_PREDICATE = "lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax"

_RANGE_ROWS = ", ".join(
    f"('{name}', {', '.join(f'{bound}::DOUBLE' for bound in box)})"
    for name, box in STANDARD_RANGES.items()
)

RANGES_CTE = f"""
    ranges(range_name, xmin, ymin, xmax, ymax) AS (
        VALUES {_RANGE_ROWS},
               ('{FULL_MESH}', '-inf'::DOUBLE, '-inf'::DOUBLE, 'inf'::DOUBLE, 'inf'::DOUBLE))"""

BOXES_CTE = f"""
    parsed AS (
        SELECT * REPLACE ({_parse_bound_sql("xmin")} AS xmin, {_parse_bound_sql("ymin")} AS ymin,
                          {_parse_bound_sql("xmax")} AS xmax, {_parse_bound_sql("ymax")} AS ymax)
        FROM range_boxes),
    boxes AS (SELECT * FROM parsed WHERE xmin + ymin + xmax + ymax IS NOT NULL),
    envelopes AS (
        SELECT box_id, range_name, b.xmin > b.xmax OR b.ymin > b.ymax AS reversed,
               least(b.xmin, b.xmax) AS xmin, least(b.ymin, b.ymax) AS ymin,
               greatest(b.xmin, b.xmax) AS xmax, greatest(b.ymin, b.ymax) AS ymax
        FROM boxes b)"""

VALID_NODES_CTE = """
    good_nodes AS (
        SELECT * FROM nodes_staging WHERE node_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY node_id) = 1 AND isfinite(lon) AND isfinite(lat))"""

TRIANGLES_CTE = """
    triangles AS (
        SELECT f.*, a.lon AS xa, a.lat AS ya, b.lon AS xb, b.lat AS yb, c.lon AS xc, c.lat AS yc,
               (xb - xa) * (yc - ya) - (xc - xa) * (yb - ya) AS turn,
               least(xa, xb, xc) AS west, greatest(xa, xb, xc) AS east,
               least(ya, yb, yc) AS south, greatest(ya, yb, yc) AS north
        FROM mesh_faces f
        JOIN mesh_nodes a ON a.node_id = node_a
        JOIN mesh_nodes b ON b.node_id = node_b
        JOIN mesh_nodes c ON c.node_id = node_c)"""

# Barycentric weights of (lon, lat) in a row of `triangles`.
BARYCENTRIC_WEIGHTS_SQL = """
    ((xb - lon) * (yc - lat) - (xc - lon) * (yb - lat)) / turn AS wa,
    ((xc - lon) * (ya - lat) - (xa - lon) * (yc - lat)) / turn AS wb,
    ((xa - lon) * (yb - lat) - (xb - lon) * (ya - lat)) / turn AS wc"""

EDGES_CTE = """
    proper_faces AS (
        SELECT * FROM mesh_faces WHERE node_a <> node_b AND node_b <> node_c AND node_c <> node_a),
    edges AS (
        SELECT least(p, q) AS node_lo, greatest(p, q) AS node_hi, count(*) AS n_faces,
               min(face_id) AS first_face, max(face_id) AS last_face
        FROM (SELECT face_id, unnest([node_a, node_b, node_c]) AS p,
                     unnest([node_b, node_c, node_a]) AS q FROM proper_faces)
        GROUP BY ALL),
    arcs AS (
        SELECT unnest([node_lo, node_hi]) AS node_id, unnest([node_hi, node_lo]) AS neighbour
        FROM edges)"""

WAVE_VALUES_CTE = f"""
    latest AS (
        SELECT * FROM wave_fields
        QUALIFY row_number() OVER (PARTITION BY node_id, time_id ORDER BY revision DESC) = 1),
    valid AS (
        SELECT node_id, time_id, hs, {valid_measure_sql("tp")} AS tp, {valid_measure_sql("dir_deg")} AS dir_deg,
               {valid_measure_sql("wind_speed")} AS wind_speed
        FROM latest WHERE isfinite(hs) AND hs >= 0),
    timed AS (SELECT * FROM valid JOIN time_steps USING (time_id))"""

VALID_OBSERVATIONS_CTE = """
    placed AS (
        SELECT DISTINCT * FROM observations
        WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)"""
