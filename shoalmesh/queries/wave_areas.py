"""Spatial queries on the wave archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.functions.boxes import Box
from shoalmesh.jobs.archive import extract_fields, remap_fields
from shoalmesh.operators import storm_areas, wave_areas, wave_surface
from shoalmesh.operators.fields import (
    get_latest_revisions,
    get_timestamped_values,
    get_valid_values,
    nullify_fill_values,
)
from shoalmesh.operators.gap_filling import fill_holes
from shoalmesh.operators.mesh import Mesh
from shoalmesh.operators.ranges import get_valid_boxes
from shoalmesh.operators.requests import compute_request_statistics
from shoalmesh.plans.scratch import resolve_output_dir, keeps_only_result
from shoalmesh.queries.shared_sql import (
    BOXES_CTE,
    IN_BOX_PREDICATE,
    IN_REGION_PREDICATE,
    TRIANGLES_CTE,
    WAVE_VALUES_CTE,
    BARYCENTRIC_WEIGHTS_SQL,
    to_utc_sql,
)
from shoalmesh.regions import EXAMPLE_REGION
from shoalmesh.sources.inputs import read_input, read_inputs, read_mesh

EXAMPLE_START = datetime(2014, 1, 1, tzinfo=UTC)
EXAMPLE_END = datetime(2015, 1, 1, tzinfo=UTC)

_SURFACES = f"""{WAVE_VALUES_CTE}, {TRIANGLES_CTE},
    heights AS (
        SELECT face_id, time_id, max(hs) FILTER (node_id = node_a) AS ha,
               max(hs) FILTER (node_id = node_b) AS hb, max(hs) FILTER (node_id = node_c) AS hc
        FROM (SELECT *, unnest([node_a, node_b, node_c]) AS node_id FROM mesh_faces)
        JOIN valid USING (node_id) GROUP BY ALL HAVING count(*) = 3),
    surfaces AS (SELECT * FROM heights JOIN triangles USING (face_id))"""


def region_period_fields(
    spark: SparkSession,
    data_dir: str,
    box: Box = EXAMPLE_REGION,
    start: datetime = EXAMPLE_START,
    end: datetime = EXAMPLE_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the valid wave values in a box for the interval [`start`, `end`)."""
    tables = read_inputs(spark, data_dir, "wave_fields", "mesh_nodes", "time_steps")
    return extract_fields(
        *tables, box, start, end, resolve_output_dir(spark, output_dir)
    )


REGION_PERIOD_FIELDS_SQL = f"""
    WITH {WAVE_VALUES_CTE}
    SELECT node_id, time_id, lon, lat, time_utc, hs, tp, dir_deg
    FROM timed JOIN mesh_nodes USING (node_id) WHERE {IN_REGION_PREDICATE} AND year({to_utc_sql("time_utc")}) = 2014
"""


@keeps_only_result
def box_period_wave_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave height statistics for each requested box over its requested time range."""
    requests, nodes = read_inputs(spark, data_dir, "range_boxes", "mesh_nodes")
    values = get_timestamped_values(
        *read_inputs(spark, data_dir, "wave_fields", "time_steps")
    )
    return compute_request_statistics(get_valid_boxes(requests), nodes, values)


BOX_PERIOD_WAVE_STATS_SQL = f"""
    WITH {BOXES_CTE}, {WAVE_VALUES_CTE},
    members AS MATERIALIZED (SELECT * FROM boxes JOIN mesh_nodes ON {IN_BOX_PREDICATE}),
    found AS (
        SELECT box_id, node_id, hs FROM members JOIN timed USING (node_id)
        WHERE coalesce(time_from <= time_utc, true) AND coalesce(time_utc <= time_to, true))
    SELECT box_id, count(DISTINCT node_id) AS n_nodes, count(hs) AS n_values,
           avg(hs) AS mean_hs, max(hs) AS max_hs
    FROM boxes LEFT JOIN found USING (box_id) GROUP BY ALL
"""


def sea_state_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by height bin, period bin and direction sector per one-degree grid cell."""
    nodes = read_input(spark, data_dir, "mesh_nodes")
    return wave_areas.build_sea_state_table(_load_valid_values(spark, data_dir), nodes)


SEA_STATE_OCCURRENCE_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    counts AS (
        SELECT floor(lon)::BIGINT AS cell_x, floor(lat)::BIGINT AS cell_y,
               floor(hs / 0.5)::BIGINT AS hs_bin, floor(tp)::BIGINT AS tp_bin,
               (floor((dir_deg + 22.5) / 45) % 8)::INT AS sector, count(*) AS n_values
        FROM valid JOIN mesh_nodes USING (node_id) WHERE tp + dir_deg IS NOT NULL GROUP BY ALL)
    SELECT *, n_values / sum(n_values) OVER (PARTITION BY cell_x, cell_y) AS cell_share FROM counts
"""


def hourly_highest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes by wave height at each time step."""
    nodes, time_steps = read_inputs(spark, data_dir, "mesh_nodes", "time_steps")
    return wave_areas.get_top_nodes_by_height(
        _load_valid_values(spark, data_dir), nodes, time_steps
    )


HOURLY_HIGHEST_NODES_SQL = f"""
    WITH {WAVE_VALUES_CTE}
    SELECT time_id,
           (row_number() OVER (PARTITION BY time_id ORDER BY hs DESC, node_id))::INT AS place,
           time_utc, node_id, lon, lat, hs
    FROM timed JOIN mesh_nodes USING (node_id) QUALIFY place <= 10
"""


@keeps_only_result
def area_weighted_wave_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean wave height per time step, weighted by area so small faces do not dominate."""
    return wave_surface.compute_surface_means(*_load_values_and_mesh(spark, data_dir))


AREA_WEIGHTED_WAVE_HEIGHT_SQL = f"""
    WITH {_SURFACES}
    SELECT time_id, count(*) AS n_faces, sum(abs(turn)) / 2 AS total_area,
           sum(abs(turn) * (ha + hb + hc) / 3) / sum(abs(turn)) AS mean_hs,
           sum(if(least(ha, hb, hc) >= 2.5, abs(turn) / 2, 0)) AS high_area
    FROM surfaces WHERE turn <> 0 GROUP BY ALL
"""


@keeps_only_result
def wave_height_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments of the 1, 2, 3, 4 and 6 metre contours at each time step."""
    return wave_surface.extract_contour_segments(
        *_load_values_and_mesh(spark, data_dir)
    )


_CROSSINGS = " || ".join(
    f"""if((h{p} >= level_m) = (h{q} >= level_m), [],
           [[x{p} + (x{q} - x{p}) * (level_m - h{p}) / (h{q} - h{p}),
             y{p} + (y{q} - y{p}) * (level_m - h{p}) / (h{q} - h{p})]])"""
    for p, q in ("ab", "bc", "ca")
)

WAVE_HEIGHT_CONTOURS_SQL = f"""
    WITH {_SURFACES},
    cut AS (
        SELECT time_id, face_id, level_m, {_CROSSINGS} AS ends
        FROM (SELECT *, unnest([1, 2, 3, 4, 6]) AS level_m FROM surfaces)
        WHERE len(list_distinct([node_a, node_b, node_c])) = 3)
    SELECT time_id, face_id, level_m,
           ends[1][1] AS lon1, ends[1][2] AS lat1, ends[2][1] AS lon2, ends[2][2] AS lat2
    FROM cut WHERE len(ends) = 2
"""


def peak_wave_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node's peak wave height onto a regular 1/16-degree grid."""
    return wave_surface.rasterize_peak_heights(*_load_values_and_mesh(spark, data_dir))


PEAK_WAVE_RASTER_SQL = f"""
    WITH {WAVE_VALUES_CTE}, {TRIANGLES_CTE},
    peaks AS (SELECT node_id, max(hs) AS peak FROM valid GROUP BY ALL),
    strips AS (
        SELECT *, unnest(range(floor(west * 16)::INT, ceil(east * 16)::INT)) AS grid_x
        FROM triangles WHERE turn <> 0),
    cells AS (
        SELECT *, unnest(range(floor(south * 16)::INT, ceil(north * 16)::INT)) AS grid_y
        FROM strips),
    held AS (
        SELECT *, (grid_x + 0.5) / 16 AS lon, (grid_y + 0.5) / 16 AS lat, {BARYCENTRIC_WEIGHTS_SQL}
        FROM cells WHERE least(wa, wb, wc) >= 0)
    SELECT grid_x, grid_y, face_id, wa * a.peak + wb * b.peak + wc * c.peak AS peak_hs
    FROM held
    JOIN peaks a ON a.node_id = node_a
    JOIN peaks b ON b.node_id = node_b
    JOIN peaks c ON c.node_id = node_c
    QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY face_id) = 1
"""


@keeps_only_result
def storm_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components with wave heights of at least three metres per time step."""
    return storm_areas.find_storm_footprints(*_load_values_and_mesh(spark, data_dir))


@keeps_only_result
def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storm footprints across consecutive hours, with each storm's duration, size and peak."""
    return storm_areas.build_storm_tracks(
        *_load_values_and_mesh(spark, data_dir),
        read_input(spark, data_dir, "time_steps"),
    )


@keeps_only_result
def fill_missing_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute invalid wave heights from neighbouring nodes, inward from each gap's boundary."""
    fields, faces = read_inputs(spark, data_dir, "wave_fields", "mesh_faces")
    return fill_holes(nullify_fill_values(get_latest_revisions(fields), ["hs"]), faces)


def remap_waves_to_resurvey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap wave heights to resurveyed faces per time step, weighted by overlap, and write them."""
    fields, *staging_tables = read_inputs(
        spark, data_dir, "wave_fields", "nodes_staging", "faces_staging"
    )
    source_mesh = read_mesh(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return remap_fields(fields, source_mesh, Mesh(*staging_tables), output_path)


def _load_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_values(read_input(spark, data_dir, "wave_fields"))


def _load_values_and_mesh(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _load_valid_values(spark, data_dir),
        *read_inputs(spark, data_dir, "mesh_faces", "mesh_nodes"),
    ]
