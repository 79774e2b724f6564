"""Data quality checks and table profiling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.operators import arrays, reports, validation
from shoalmesh.operators.mesh import with_point_geometry
from shoalmesh.plans.scratch import resolve_output_dir
from shoalmesh.sources.deliveries import decode_arrays, build_file_table
from shoalmesh.sources.formats import write_parquet
from shoalmesh.sources.inputs import read_input, read_inputs


def check_required_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables required for conversion that each delivery is missing, with the reason."""
    files = build_file_table(read_input(spark, data_dir, "mesh_files"))
    return arrays.find_missing_variables(decode_arrays(files, chunk_length=None))


def check_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List chunks with mismatched coordinate array lengths, or a preceding gap or overlap."""
    return arrays.find_chunk_problems(read_input(spark, data_dir, "mesh_chunks"))


CHECK_CHUNKS_SQL = """
    WITH spans AS (
        SELECT DISTINCT mesh_id, chunk_kind, start_pos, coalesce(len(lat), 0) AS n_lat,
               coalesce(if(chunk_kind = 'nodes', len(lon), len(faces)), 0) AS n
        FROM mesh_chunks),
    followed AS (
        SELECT *, coalesce(max(start_pos + n) OVER (
            PARTITION BY mesh_id, chunk_kind ORDER BY start_pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS expected
        FROM spans)
    SELECT mesh_id, chunk_kind, start_pos, if(start_pos > expected, 'gap', 'overlap') AS problem,
           expected, start_pos AS actual
    FROM followed WHERE start_pos <> expected
    UNION ALL
    SELECT mesh_id, chunk_kind, start_pos, 'length_mismatch', n, n_lat
    FROM spans WHERE chunk_kind = 'nodes' AND n <> n_lat
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all null and NaN values in the node and face staging tables."""
    id_cols = {"nodes_staging": "node_id", "faces_staging": "face_id"}
    return reports.stacked(
        {
            name: validation.find_missing_values(
                read_input(spark, data_dir, name), id_col
            )
            for name, id_col in id_cols.items()
        }
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, {columns[0]} AS row_id, '{column}' AS column_name,
               if({column} IS NULL, 'null', 'nan') AS problem
        FROM {table} WHERE {column} IS NULL OR isnan({column}::DOUBLE)"""
    for table, columns in (
        ("nodes_staging", ("node_id", "lon", "lat")),
        ("faces_staging", ("face_id", "node_a", "node_b", "node_c")),
    )
    for column in columns
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and timestamps, distinguishing exact duplicates from conflicting rows."""
    nodes, faces = read_inputs(spark, data_dir, "nodes_staging", "faces_staging")
    time_steps = read_input(spark, data_dir, "time_steps")
    time_steps = time_steps.withColumn("time_utc", F.unix_micros("time_utc"))

    def find_duplicates(df: DataFrame, *keys: str) -> DataFrame:
        duplicates_by_key = {
            key: validation.find_duplicate_keys(df, key) for key in keys
        }
        return reports.stacked(duplicates_by_key, "column_name")

    return reports.stacked(
        {
            "nodes_staging": find_duplicates(nodes, "node_id"),
            "faces_staging": find_duplicates(faces, "face_id"),
            "time_steps": find_duplicates(time_steps, "time_id", "time_utc"),
        }
    )


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{key}' AS column_name, {key_expr} AS key_value,
               count(*) AS n_rows, count(DISTINCT t) AS n_versions
        FROM {table} t WHERE {key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for table, key, key_expr in (
        ("nodes_staging", "node_id", "node_id"),
        ("faces_staging", "face_id", "face_id"),
        ("time_steps", "time_id", "time_id"),
        ("time_steps", "time_utc", "epoch_us(time_utc)"),
    )
)


def check_face_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged face vertices that reference a node missing from the node staging table."""
    return validation.find_dangling_vertices(
        *read_inputs(spark, data_dir, "faces_staging", "nodes_staging")
    )


CHECK_FACE_REFERENCES_SQL = """
    SELECT * FROM (UNPIVOT faces_staging ON node_a, node_b, node_c INTO NAME vertex VALUE node_id)
    ANTI JOIN nodes_staging USING (node_id)
"""


def check_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zones with the wrong geometry type or SRID, or without a valid closed ring."""
    return validation.find_polygon_problems(
        read_input(spark, data_dir, "sea_zones"), "zone_id"
    )


CHECK_ZONE_GEOMETRY_SQL = """
    WITH counted AS (
        SELECT *, coalesce(len(ring), 0) AS n_points,
               len([p FOR p IN ring IF isfinite(p.x) AND isfinite(p.y)]) AS n_finite
        FROM sea_zones),
    judged AS (
        SELECT zone_id, unnest([
            CASE WHEN geom_kind IS DISTINCT FROM 'Polygon' THEN 'wrong_kind' END,
            CASE WHEN srid IS DISTINCT FROM 4326 THEN 'wrong_srid' END,
            CASE WHEN n_points < 4 THEN 'too_few_points' END,
            CASE WHEN n_finite < n_points THEN 'bad_coordinate' END,
            CASE WHEN n_finite = n_points AND ring[1] <> ring[-1] THEN 'open_ring' END
        ]) AS problem, n_points
        FROM counted)
    SELECT * FROM judged WHERE problem IS NOT NULL
"""


def mesh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loaded mesh's row counts, spatial extent and time range in one row."""
    tables = read_inputs(spark, data_dir, "mesh_nodes", "mesh_faces", "time_steps")
    return reports.mesh_overview(*tables)


MESH_SUMMARY_SQL = """
    SELECT count(*) AS n_nodes, (SELECT count(*) FROM mesh_faces) AS n_faces,
           (SELECT count(*) FROM time_steps) AS n_times,
           min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax,
           printf('lon [%.4f, %.4f], lat [%.4f, %.4f]', xmin, xmax, ymin, ymax) AS extent_text,
           (SELECT arg_min(time_utc, time_id) FROM time_steps) AS first_utc,
           (SELECT arg_max(time_utc, time_id) FROM time_steps) AS last_utc
    FROM mesh_nodes
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main tables' numeric columns: null, NaN and distinct counts, min and max."""
    table_names = ("mesh_nodes", "nodes_staging", "wave_fields")
    return reports.stacked(
        {
            name: reports.numeric_profile(read_input(spark, data_dir, name))
            for name in table_names
        }
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count(value) AS n_null, count(value) - count(number) AS n_nan,
               count(DISTINCT number) AS n_distinct,
               min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value
        FROM (SELECT {column} AS value, CASE WHEN NOT isnan(value::DOUBLE) THEN value END AS number
              FROM {table})"""
    for table, columns in (
        ("mesh_nodes", ("node_id", "lon", "lat")),
        ("nodes_staging", ("node_id", "lon", "lat")),
        (
            "wave_fields",
            ("node_id", "time_id", "revision", "hs", "tp", "dir_deg", "wind_speed"),
        ),
    )
    for column in columns
)


def node_table_footprint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nodes with point geometry and return the table's row count and size on disk."""
    target_dir = resolve_output_dir(spark, output_dir)
    write_parquet(
        with_point_geometry(read_input(spark, data_dir, "mesh_nodes")),
        target_dir,
        "nodes",
    )
    return reports.table_footprint(spark, f"{target_dir}/nodes")
