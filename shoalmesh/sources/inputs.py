"""Input table readers and their explicit schemas. Schemas are never inferred from files."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.operators.mesh import Mesh

_NODES_SCHEMA = "node_id bigint, lon double, lat double"
_FACES_SCHEMA = "face_id bigint, node_a bigint, node_b bigint, node_c bigint"

INPUT_SCHEMAS = {
    "mesh_files": "mesh_id bigint, delivered_at timestamp, node_file binary, time_file binary",
    "mesh_chunks": (
        "mesh_id bigint, chunk_kind string, start_pos bigint, "
        "lon array<double>, lat array<double>, faces array<array<double>>"
    ),
    "nodes_staging": _NODES_SCHEMA,
    "faces_staging": _FACES_SCHEMA,
    "mesh_nodes": _NODES_SCHEMA,
    "mesh_faces": _FACES_SCHEMA,
    "time_steps": "time_id bigint, time_utc timestamp",
    "range_boxes": (
        "box_id bigint, range_name string, xmin string, ymin string, xmax string, ymax string, "
        "time_from timestamp, time_to timestamp"
    ),
    "sea_zones": (
        "zone_id bigint, zone_name string, geom_kind string, srid int, "
        "ring array<struct<x: double, y: double>>"
    ),
    "query_timings": (
        "range_name string, method string, n_nodes bigint, started_at timestamp, ended_at timestamp"
    ),
    "wave_fields": (
        "node_id bigint, time_id bigint, revision int, "
        "hs double, tp double, dir_deg double, wind_speed double, written_at timestamp"
    ),
    "wave_block": "node_id bigint, time_id bigint, revision int, hs double",
    "observations": (
        "obs_id bigint, platform string, observed_at timestamp, lon double, lat double, "
        "radius_m double, hs_obs double, received_at timestamp"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def read_mesh(spark: SparkSession, data_dir: str) -> Mesh:
    """Read the mesh from the mesh_nodes and mesh_faces input tables."""
    return Mesh(*read_inputs(spark, data_dir, "mesh_nodes", "mesh_faces"))
