"""Collocate observations with model values in space and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.boxes import in_range
from shoalmesh.functions.instants import MICROS_PER_HOUR, epoch_hour, nearest_epoch_hour
from shoalmesh.functions.numeric import is_valid_measurement
from shoalmesh.functions.sphere import WORLD
from shoalmesh.functions.triangles import VertexColumns
from shoalmesh.operators.fields import FIELD_KEY, join_heights
from shoalmesh.operators.mesh import CORNERS, VERTICES, with_corners
from shoalmesh.operators.overlay import find_containing_faces
from shoalmesh.operators.proximity import find_nearest_nodes
from shoalmesh.operators.validation import explode_failed_checks
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.scratch import materialize

_MIN_PAIRS_FOR_CORRELATION = 3


def get_located_observations(observations: DataFrame, *columns: str) -> DataFrame:
    """Return distinct (obs_id, lon, lat, *columns) rows for observations with valid coordinates."""
    located = observations.where(in_range("lon", "lat", WORLD))
    return located.select("obs_id", "lon", "lat", *columns).distinct()


def find_observation_problems(observations: DataFrame) -> DataFrame:
    """Return one deduplicated row (obs_id, platform, problem) per observation and failed check.

    'shared_instant' is only a warning that the platform has another observation with the same
    observed_at. Every other problem causes at least one job to skip the observation.
    """
    instant_key = ["platform", "observed_at"]
    instants = observations.groupBy(*instant_key).agg(
        F.expr("min(obs_id) < max(obs_id) AS is_shared")
    )
    failure_conditions = {
        "bad_position": ~F.coalesce(in_range("lon", "lat", WORLD), F.lit(False)),
        "no_time": F.isnull("observed_at"),
        "bad_height": ~is_valid_measurement("hs_obs"),
        "bad_radius": ~is_valid_measurement("radius_m"),
        "shared_instant": F.col("is_shared"),
    }
    flagged = lookup_join(observations, instants.where("is_shared"), instant_key)
    return flagged.select(
        "obs_id", "platform", explode_failed_checks(failure_conditions).alias("problem")
    ).distinct()


def interpolate(
    observations: DataFrame,
    faces: DataFrame,
    nodes: DataFrame,
    fields: DataFrame,
    times: DataFrame,
) -> DataFrame:
    """Interpolate model hs at each observation, barycentrically in space and linearly in time.

    An observation is dropped unless all required values exist: three if it falls exactly on the
    hour, otherwise six.
    """
    timestamped = get_located_observations(
        observations.where(F.isnotnull("observed_at")), "observed_at"
    )
    weights = triangles.barycentric_weights(VertexColumns("lon", "lat"))
    face_columns = dict(zip((f"weight_{corner}" for corner in CORNERS), weights)) | {
        v: v for v in VERTICES
    }
    spatial_weights = (
        find_containing_faces(
            timestamped.select("lon", "lat").distinct(), with_corners(faces, nodes)
        )
        .groupBy("lon", "lat")
        .agg(
            F.min("face_id").alias("face_id"),
            *(
                F.min_by(value, "face_id").alias(name)
                for name, value in face_columns.items()
            ),
        )
    )
    hour_fraction = (
        F.pmod(F.unix_micros("observed_at"), F.lit(MICROS_PER_HOUR)) / MICROS_PER_HOUR
    )
    terms = (
        lookup_join(timestamped, spatial_weights, ["lon", "lat"], "inner")
        .withColumns(
            {"hour_before": epoch_hour("observed_at"), "past_hour": hour_fraction}
        )
        .selectExpr(
            "*",
            "stack(2, hour_before, 1 - past_hour, hour_before + 1, past_hour) AS (hour, in_time)",
        )
        .where("in_time > 0")
        .join(_get_step_hours(times), "hour")
        .selectExpr(
            "obs_id",
            "face_id",
            "time_id",
            "in_time",
            "if(past_hour > 0, 6, 3) AS n_terms",
            "stack(3, node_a, weight_a, node_b, weight_b, node_c, weight_c) AS (node_id, in_space)",
        )
    )
    return (
        join_heights(terms, fields)
        .groupBy("obs_id", "face_id", "n_terms")
        .agg(
            F.expr("sum(in_time * in_space * hs) AS model_hs"),
            F.count("*").alias("n_found"),
        )
        .where("n_found = n_terms")
        .select("obs_id", "face_id", "model_hs")
    )


def match_nearest_values(
    observations: DataFrame, nodes: DataFrame, fields: DataFrame, times: DataFrame
) -> DataFrame:
    """Match each valid observation to the valid model value at its nearest node and nearest hour.

    The node must lie within the observation's radius. There is no fallback to another node or hour.
    """
    valid_observations = observations.where(
        is_valid_measurement("hs_obs") & is_valid_measurement("radius_m")
    )
    points = materialize(
        get_located_observations(
            valid_observations, "platform", "observed_at", "radius_m", "hs_obs"
        )
        .withColumn("hour", nearest_epoch_hour("observed_at"))
        .join(_get_step_hours(times), "hour")
    )
    matched = find_nearest_nodes(points, nodes, 1, within_m="radius_m")
    output_columns = "obs_id", "platform", "observed_at", "hs_obs", *FIELD_KEY
    return join_heights(matched.select(*output_columns), fields)


def compute_skill_metrics(
    pairs: DataFrame, group_column: str = "platform"
) -> DataFrame:
    """Compute the pair count, observed and model means, RMSE and Pearson correlation per group."""
    can_correlate = (
        (F.count("*") >= _MIN_PAIRS_FOR_CORRELATION)
        & (F.min("hs") < F.max("hs"))
        & (F.min("hs_obs") < F.max("hs_obs"))
    )
    stddev_product = F.stddev_pop("hs") * F.stddev_pop("hs_obs")
    return pairs.groupBy(group_column).agg(
        F.count("*").alias("n_pairs"),
        F.avg("hs_obs").alias("mean_obs"),
        F.avg("hs").alias("mean_model"),
        F.expr("sqrt(avg(pow(hs - hs_obs, 2)))").alias("rmse"),
        F.when(
            can_correlate, F.try_divide(F.covar_pop("hs", "hs_obs"), stddev_product)
        ).alias("correlation"),
    )


def _get_step_hours(times: DataFrame) -> DataFrame:
    return times.select("time_id", epoch_hour("time_utc").alias("hour"))
