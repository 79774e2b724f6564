"""Queries that run a streaming job over a table's backlog and return its final state."""

import math

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.operators.fields import FIELD_KEY, MEASURES
from shoalmesh.operators.zones import ZoneIndex
from shoalmesh.plans.scratch import create_scratch_dir
from shoalmesh.queries.shared_sql import (
    IN_BOX_PREDICATE,
    RANGES_CTE,
    WAVE_VALUES_CTE,
    valid_measure_sql,
    to_utc_sql,
    zone_members_ctes,
)
from shoalmesh.sources.inputs import read_input, read_inputs
from shoalmesh.sources.store import TableStore
from shoalmesh.streaming import meshes, observations, waves
from shoalmesh.streaming.arrivals import write_backlog, read_input_stream

_N_BATCHES = 3
_MIN_FILES = 4 * _N_BATCHES


def stream_chunk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble meshes from streamed chunks and report gaps in their node and face ids."""
    chunk_stream, store = _prepare_backlog_stream(spark, data_dir, "mesh_chunks")
    meshes.start_chunk_ingestion(chunk_stream, store).awaitTermination()
    return meshes.get_assembly_progress(store)


STREAM_CHUNK_INGEST_SQL = """
    WITH ids AS (
        SELECT mesh_id, start_pos + generate_subscripts(lon, 1) AS node_id, NULL AS face_id
        FROM mesh_chunks WHERE chunk_kind = 'nodes' AND len(lon) = len(lat)
        UNION ALL
        SELECT mesh_id, NULL, start_pos + generate_subscripts(faces, 1)
        FROM mesh_chunks WHERE chunk_kind = 'faces'
        UNION ALL
        SELECT mesh_id, NULL, NULL FROM mesh_chunks)
    SELECT mesh_id, count(DISTINCT node_id) AS n_nodes, count(DISTINCT face_id) AS n_faces,
           coalesce(max(node_id), 0) - n_nodes AS missing_nodes,
           coalesce(max(face_id), 0) - n_faces AS missing_faces,
           n_nodes > 0 AND n_faces > 0 AND missing_nodes = 0 AND missing_faces = 0 AS gapless
    FROM ids GROUP BY mesh_id
"""


def stream_field_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed model output and reruns, and return the latest revision of each value."""
    field_stream, store = _prepare_backlog_stream(spark, data_dir, "wave_fields")
    waves.start_field_upsert(field_stream, store).awaitTermination()
    return store.read("wave_fields").select(
        *FIELD_KEY, "revision", "written_at", *MEASURES
    )


STREAM_FIELD_UPSERT_SQL = f"""
    WITH {WAVE_VALUES_CTE}
    SELECT node_id, time_id, revision, written_at,
           {", ".join(f"{valid_measure_sql(name)} AS {name}" for name in MEASURES)}
    FROM latest
"""


def stream_range_daily_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily count and height stats of streamed output per standard range and revision."""
    field_stream, store = _prepare_backlog_stream(spark, data_dir, "wave_fields")
    nodes, time_steps = read_inputs(spark, data_dir, "mesh_nodes", "time_steps")
    waves.start_range_aggregation(
        field_stream, nodes, time_steps, store
    ).awaitTermination()
    return waves.get_range_daily_stats(store)


STREAM_RANGE_DAILY_WAVES_SQL = f"""
    WITH {RANGES_CTE}
    SELECT range_name, {to_utc_sql("time_utc")}::DATE AS day_utc, revision,
           count(*) AS n_values, avg(hs) AS mean_hs, max(hs) AS max_hs
    FROM (SELECT DISTINCT * FROM wave_fields WHERE isfinite(hs) AND hs >= 0)
    JOIN time_steps USING (time_id) JOIN mesh_nodes USING (node_id) JOIN ranges ON {IN_BOX_PREDICATE}
    GROUP BY ALL
"""


def stream_zone_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed observations per zone over six-hour windows sliding every three hours."""
    observation_stream, store = _prepare_backlog_stream(spark, data_dir, "observations")
    zone_index = ZoneIndex(read_input(spark, data_dir, "sea_zones"))
    observations.start_zone_aggregation(
        observation_stream, zone_index, store
    ).awaitTermination()
    return observations.get_zone_window_stats(store)


STREAM_ZONE_OBSERVATIONS_SQL = f"""
    WITH readings AS (
        SELECT DISTINCT * FROM observations
        WHERE observed_at IS NOT NULL AND isfinite(lon) AND isfinite(lat)
          AND isfinite(hs_obs) AND hs_obs >= 0),
    {zone_members_ctes("readings", "obs_id")}
    SELECT zone_id,
           to_timestamp((floor(epoch(observed_at) / 10800) - back) * 10800) AS window_start,
           count(*) AS n_obs, avg(hs_obs) AS mean_hs, max(hs_obs) AS max_hs
    FROM members JOIN (SELECT *, unnest([0, 1]) AS back FROM readings) USING (obs_id) GROUP BY ALL
"""


def stream_high_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed high-wave observations into spells per platform, merging late data."""
    observation_stream, store = _prepare_backlog_stream(spark, data_dir, "observations")
    observations.start_spell_tracking(observation_stream, store).awaitTermination()
    return store.read("spells")


STREAM_HIGH_WAVE_SPELLS_SQL = """
    WITH marked AS (
        SELECT *, epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER (
            PARTITION BY platform ORDER BY observed_at) > 7200e6 AS begins
        FROM (SELECT DISTINCT * FROM observations)
        WHERE observed_at IS NOT NULL AND isfinite(hs_obs) AND hs_obs >= 2.5),
    numbered AS (
        SELECT *,
               count(*) FILTER (begins) OVER (PARTITION BY platform ORDER BY observed_at) AS spell
        FROM marked)
    SELECT platform, min(observed_at) AS start_utc, max(observed_at) AS end_utc,
           count(*) AS n_obs, max(hs_obs) AS peak_hs
    FROM numbered GROUP BY platform, spell
"""


def _prepare_backlog_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, TableStore]:
    """Return a stream that replays an input table in micro-batches, and an empty output store."""
    source_dir = create_scratch_dir(spark, "arrivals")
    n_files = write_backlog(read_input(spark, data_dir, table), source_dir, _MIN_FILES)
    stream = read_input_stream(
        spark, source_dir, table, math.ceil(n_files / _N_BATCHES)
    )
    return stream, TableStore(spark)
