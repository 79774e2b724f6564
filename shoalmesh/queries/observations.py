"""Queries that collocate observations with the mesh and compare them with model output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.functions.numeric import is_valid_measurement
from shoalmesh.jobs.correction import train_and_evaluate
from shoalmesh.operators import collocation, overlay, proximity
from shoalmesh.operators.collocation import get_located_observations
from shoalmesh.operators.mesh import with_corners
from shoalmesh.plans.scratch import resolve_output_dir, keeps_only_result
from shoalmesh.queries.shared_sql import (
    VALID_OBSERVATIONS_CTE,
    TRIANGLES_CTE,
    WAVE_VALUES_CTE,
    BARYCENTRIC_WEIGHTS_SQL,
    distance_m_sql,
    valid_measure_sql,
)
from shoalmesh.sources.inputs import read_input, read_inputs

TRAINING_ENDS = datetime(2015, 1, 1, tzinfo=UTC)

_IN_REACH = f"""
    in_reach AS (
        SELECT obs_id, node_id, {distance_m_sql("o", "n")} AS distance_m
        FROM placed o JOIN mesh_nodes n
          ON n.lat BETWEEN o.lat - radius_m / 111000 AND o.lat + radius_m / 111000
        WHERE isfinite(radius_m) AND distance_m <= radius_m)"""

_HELD = f"""
    held AS (
        SELECT *, {BARYCENTRIC_WEIGHTS_SQL}
        FROM placed JOIN triangles ON lon BETWEEN west AND east AND lat BETWEEN south AND north
        WHERE turn <> 0 AND least(wa, wb, wc) >= 0)"""

_PAIRS = f"""{VALID_OBSERVATIONS_CTE}, {_IN_REACH}, {WAVE_VALUES_CTE},
    closest AS (
        SELECT * FROM in_reach
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY distance_m, node_id) = 1),
    pairs AS (
        SELECT obs_id, platform, observed_at, hs_obs, hs
        FROM placed JOIN closest USING (obs_id) JOIN timed ON timed.node_id = closest.node_id
         AND epoch(time_utc) = 3600 * floor(epoch(observed_at) / 3600 + 0.5)
        WHERE {valid_measure_sql("hs_obs")} IS NOT NULL)"""


def check_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observations with an invalid position, time, wave height or radius.

    Distinct observations with the same platform and timestamp are also reported.
    """
    return collocation.find_observation_problems(
        read_input(spark, data_dir, "observations")
    )


CHECK_OBSERVATIONS_SQL = f"""
    WITH {VALID_OBSERVATIONS_CTE},
    reports AS (
        SELECT *, count(observed_at) OVER (PARTITION BY platform, observed_at) AS n_at_instant,
               obs_id IN (SELECT obs_id FROM placed) AS is_placed
        FROM (SELECT DISTINCT * FROM observations)),
    judged AS (
        SELECT obs_id, platform, unnest([
            CASE WHEN NOT is_placed THEN 'bad_position' END,
            CASE WHEN observed_at IS NULL THEN 'no_time' END,
            CASE WHEN {valid_measure_sql("hs_obs")} IS NULL THEN 'bad_height' END,
            CASE WHEN {valid_measure_sql("radius_m")} IS NULL THEN 'bad_radius' END,
            CASE WHEN n_at_instant > 1 THEN 'shared_instant' END
        ]) AS problem
        FROM reports)
    SELECT * FROM judged WHERE problem IS NOT NULL
"""


def nodes_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes within each observation's search radius, with their distances."""
    observations, nodes = read_inputs(spark, data_dir, "observations", "mesh_nodes")
    query_points = get_located_observations(
        observations.where(is_valid_measurement("radius_m")), "radius_m"
    )
    return proximity.find_nodes_within_radius(query_points, nodes).select(
        "obs_id", "node_id", "distance_m"
    )


NODES_WITHIN_DISTANCE_SQL = (
    f"WITH {VALID_OBSERVATIONS_CTE}, {_IN_REACH} SELECT * FROM in_reach"
)


@keeps_only_result
def nearest_nodes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the `k` nearest nodes to each observation, with no distance limit."""
    observations, nodes = read_inputs(spark, data_dir, "observations", "mesh_nodes")
    return proximity.find_nearest_nodes(
        get_located_observations(observations), nodes, k
    ).drop("lon", "lat")


NEAREST_NODES_SQL = f"""
    WITH {VALID_OBSERVATIONS_CTE},
    best AS (
        SELECT obs_id, min({{'metres': {distance_m_sql("o", "n")}, 'id': node_id}}, 3) AS nodes
        FROM placed o, mesh_nodes n GROUP BY ALL)
    SELECT obs_id, generate_subscripts(nodes, 1)::INT AS nearness,
           unnest(nodes).id AS node_id, unnest(nodes).metres AS distance_m
    FROM best
"""


def locate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the face containing each observation; `face_id` is null on land or outside the mesh."""
    observations, *mesh = read_inputs(
        spark, data_dir, "observations", "mesh_faces", "mesh_nodes"
    )
    located_df = overlay.locate_points(
        get_located_observations(observations), with_corners(*mesh)
    )
    return located_df.select("obs_id", "face_id", "n_faces")


LOCATE_OBSERVATIONS_SQL = f"""
    WITH {VALID_OBSERVATIONS_CTE}, {TRIANGLES_CTE}, {_HELD}
    SELECT obs_id, min(face_id) AS face_id, count(face_id) AS n_faces
    FROM placed LEFT JOIN held USING (obs_id) GROUP BY ALL
"""


def interpolate_at_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the modelled wave height to each observation's exact location and time."""
    table_names = (
        "observations",
        "mesh_faces",
        "mesh_nodes",
        "wave_fields",
        "time_steps",
    )
    return collocation.interpolate(*read_inputs(spark, data_dir, *table_names))


INTERPOLATE_AT_OBSERVATIONS_SQL = f"""
    WITH {VALID_OBSERVATIONS_CTE}, {TRIANGLES_CTE}, {WAVE_VALUES_CTE}, {_HELD},
    chosen AS (
        SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY face_id) = 1),
    around AS MATERIALIZED (
        SELECT *, 1 - abs(epoch_us(observed_at) - epoch_us(time_utc)) / 3600e6 AS weight
        FROM chosen JOIN time_steps ON epoch_us(time_utc) > epoch_us(observed_at) - 3600000000
                                   AND epoch_us(time_utc) < epoch_us(observed_at) + 3600000000)
    SELECT obs_id, face_id, sum(weight * (wa * a.hs + wb * b.hs + wc * c.hs)) AS model_hs
    FROM around s
    LEFT JOIN valid a ON a.node_id = node_a AND a.time_id = s.time_id
    LEFT JOIN valid b ON b.node_id = node_b AND b.time_id = s.time_id
    LEFT JOIN valid c ON c.node_id = node_c AND c.time_id = s.time_id
    GROUP BY ALL HAVING count(a.hs + b.hs + c.hs) = if(max(weight) = 1, 1, 2)
"""


def model_skill_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave height skill metrics for each platform (buoy, ship or satellite pass)."""
    return collocation.compute_skill_metrics(_load_nearest_pairs(spark, data_dir))


MODEL_SKILL_BY_PLATFORM_SQL = f"""
    WITH {_PAIRS}
    SELECT platform, count(*) AS n_pairs, avg(hs_obs) AS mean_obs, avg(hs) AS mean_model,
           sqrt(avg(pow(hs - hs_obs, 2))) AS rmse,
           CASE WHEN count(*) >= 3 AND least(count(DISTINCT hs), count(DISTINCT hs_obs)) > 1
                THEN corr(hs, hs_obs) END AS correlation
    FROM pairs GROUP BY platform
"""


def learn_wave_correction(
    spark: SparkSession,
    data_dir: str,
    training_ends: datetime = TRAINING_ENDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a wave height correction on data before `training_ends` and apply it to later data."""
    pairs_df = _load_nearest_pairs(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    corrected_df = train_and_evaluate(pairs_df, training_ends, target_dir)
    return corrected_df.selectExpr("obs_id", "hs AS model_hs", "corrected_hs")


LEARN_WAVE_CORRECTION_SQL = f"""
    WITH {_PAIRS},
    line AS (
        SELECT regr_intercept(hs_obs, hs) AS intercept, regr_slope(hs_obs, hs) AS slope FROM pairs
        WHERE observed_at < TIMESTAMPTZ '2015-01-01 00:00:00+00' HAVING count(DISTINCT hs) > 1)
    SELECT obs_id, hs AS model_hs, greatest(coalesce(intercept + slope * hs, hs), 0) AS corrected_hs
    FROM pairs LEFT JOIN line ON true WHERE observed_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
"""


def _load_nearest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = "observations", "mesh_nodes", "wave_fields", "time_steps"
    return collocation.match_nearest_values(*read_inputs(spark, data_dir, *table_names))
