"""Convert coordinate and connectivity arrays to node and face rows.

Ids are 1-based array positions, and faces reference nodes by those ids. Every chunk carries the
offset of its first element, so ids never depend on row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box, union_extent
from shoalmesh.functions.numeric import is_finite, truncate_to_long
from shoalmesh.operators.mesh import VERTICES
from shoalmesh.plans.ordering import with_preceding_max

# Variables that a delivery must contain, by file kind.
LON = "node_LON"
LAT = "node_LAT"
FACES = "SCHISM_hgrid_face_nodes"
TIME = "TIME"
REQUIRED_VARIABLES = {"node_file": (LON, LAT, FACES), "time_file": (TIME,)}

CHUNK_KEY = ["mesh_id", "chunk_kind", "start_pos"]


def find_missing_variables(arrays: DataFrame) -> DataFrame:
    """Return the required variables missing from each delivery's decoded arrays, with a reason."""
    required = F.create_map(
        *(
            literal
            for kind, names in REQUIRED_VARIABLES.items()
            for literal in (F.lit(kind), F.lit(list(names)))
        )
    )[F.col("file_kind")]
    name = F.col("variable_name")
    found = F.collect_set(F.when(F.array_contains(required, name), name))
    reason = F.when(F.col("state") == "intact", "absent").otherwise(F.col("state"))
    return (
        arrays.groupBy("mesh_id", "file_kind", "state")
        .agg(found.alias("found"))
        .select(
            "mesh_id",
            F.explode(F.array_except(required, "found")).alias("variable_name"),
            "file_kind",
            reason.alias("reason"),
        )
    )


def compute_delivery_status(arrays: DataFrame) -> DataFrame:
    """Return each delivery's `status`: the first error that blocks its conversion, or 'ok'.

    `has_nodes` is true if both coordinate arrays exist and match in length, regardless of status.
    """
    size = F.col("n_rows") * F.col("n_cols")
    summary = arrays.groupBy("mesh_id").agg(
        F.bool_or(
            (F.col("file_kind") == "node_file") & (F.col("state") == "intact")
        ).alias("read"),
        F.max(F.when(is_required_variable(LON), size)).alias("n_lon"),
        F.max(F.when(is_required_variable(LAT), size)).alias("n_lat"),
        F.max(F.when(is_required_variable(FACES), F.col("n_cols"))).alias("face_width"),
        F.count_if(is_required_variable(TIME)).alias("n_time_chunks"),
    )
    status = (
        F.when(~F.col("read"), "unreadable")
        .when(
            F.isnull("n_lon") | F.isnull("n_lat") | F.isnull("face_width"),
            "missing_variable",
        )
        .when(F.col("n_lon") != F.col("n_lat"), "length_mismatch")
        .when(~F.col("face_width").isin(3, 4), "bad_shape")
        .when(F.col("n_time_chunks") == 0, "no_time")
        .otherwise("ok")
    )
    has_nodes = F.coalesce(F.col("n_lon") == F.col("n_lat"), F.lit(False))
    return summary.select(
        "mesh_id", status.alias("status"), has_nodes.alias("has_nodes")
    )


def is_required_variable(name: str) -> Column:
    """Return a predicate for decoded chunks of variable `name` in its expected file kind."""
    (kind,) = (kind for kind, names in REQUIRED_VARIABLES.items() if name in names)
    return (F.col("file_kind") == kind) & (F.col("variable_name") == name)


def build_array_catalogue(arrays: DataFrame) -> DataFrame:
    """Return the shape, NaN count and non-NaN value range per delivery and variable."""
    entry = F.col("entry")
    non_nan_entry = F.when(~F.isnan(entry), entry)
    return (
        arrays.where(F.isnotnull("variable_name"))
        .withColumn("entry", F.explode_outer("entries"))
        .groupBy("mesh_id", "variable_name", "n_rows", "n_cols")
        .agg(
            F.count_if(F.isnan(entry)).alias("n_nan"),
            F.min(non_nan_entry).alias("min_value"),
            F.max(non_nan_entry).alias("max_value"),
        )
    )


def nodes_from_arrays(arrays: DataFrame) -> DataFrame:
    """Build node rows from decoded arrays. Each delivery's coordinates must match in length."""
    lon, lat = (
        arrays.where(is_required_variable(variable)).select(
            "mesh_id", "start_pos", F.col("entries").alias(name)
        )
        for variable, name in ((LON, "lon"), (LAT, "lat"))
    )
    return _explode_node_chunks(
        lon.join(lat.hint("merge"), ["mesh_id", "start_pos"])
    ).drop("start_pos")


def faces_from_arrays(arrays: DataFrame, strict: bool = False) -> DataFrame:
    """Build face rows from decoded three- or four-column matrices chunked on row boundaries."""
    width = F.col("n_cols").cast("int")
    row_starts = F.sequence(F.lit(1), F.size("entries"), width)
    chunks = arrays.where(is_required_variable(FACES) & (F.size("entries") > 0)).select(
        "mesh_id",
        F.expr("start_pos div n_cols").alias("start_pos"),
        F.transform(row_starts, lambda start: F.slice("entries", start, width)).alias(
            "faces"
        ),
    )
    return _explode_face_chunks(chunks, strict).drop("start_pos", "had_fourth")


def compute_mesh_stats(arrays: DataFrame) -> DataFrame:
    """Compute each mesh's node count, face count and extent from valid arrays, ignoring NaNs."""
    lon, lat = (
        F.array_remove(
            F.when(is_required_variable(name), F.col("entries")), float("nan")
        )
        for name in (LON, LAT)
    )
    chunk_extent = Box(
        F.array_min(lon), F.array_min(lat), F.array_max(lon), F.array_max(lat)
    )
    return arrays.groupBy("mesh_id").agg(
        F.sum(F.when(is_required_variable(LON), F.size("entries"))).alias("n_nodes"),
        F.max(F.when(is_required_variable(FACES), F.col("n_rows"))).alias("n_faces"),
        *union_extent(chunk_extent).aliased(),
    )


def chunk_rejection_reason() -> Column:
    """Return the rejection reason for a `mesh_chunks` row, or null if the chunk is valid."""
    is_node_chunk = F.col("chunk_kind") == "nodes"
    is_face_chunk = F.col("chunk_kind") == "faces"
    return (
        F.when(is_node_chunk & (F.isnull("lon") | F.isnull("lat")), "null_list")
        .when(is_node_chunk & (F.size("lon") != F.size("lat")), "length_mismatch")
        .when(is_face_chunk & F.isnull("faces"), "null_list")
        .when(~is_node_chunk & ~is_face_chunk, "unknown_kind")
    )


def find_rejected_chunks(chunks: DataFrame) -> DataFrame:
    """Return invalid chunks with their rejection reason, deduplicated by chunk key."""
    rejected = chunks.withColumn("reason", chunk_rejection_reason()).where(
        F.isnotnull("reason")
    )
    return rejected.dropDuplicates(CHUNK_KEY)


def assemble_nodes(chunks: DataFrame) -> DataFrame:
    """Build one row per mesh and node, tolerating duplicate, overlapping or missing chunks."""
    valid_chunks = chunks.where(
        (F.col("chunk_kind") == "nodes") & chunk_rejection_reason().isNull()
    )
    return _deduplicate_by_latest_chunk(_explode_node_chunks(valid_chunks), "node_id")


def assemble_faces(chunks: DataFrame, strict: bool = False) -> DataFrame:
    """Build one row per mesh and face, tolerating duplicate, overlapping or missing chunks.

    Quadrilaterals are truncated to three vertices and flagged, or fail the job if `strict` is set.
    """
    rows = _explode_face_chunks(chunks.where(F.col("chunk_kind") == "faces"), strict)
    return _deduplicate_by_latest_chunk(rows, "face_id")


def find_chunk_problems(chunks: DataFrame) -> DataFrame:
    """Find chunks that would corrupt id numbering: length mismatches, gaps and overlaps."""

    def array_length(name: str) -> Column:
        return F.coalesce(F.array_size(name), F.lit(0)).cast("long")

    def problem_when(
        name: str, condition: Column, expected: Column, actual: Column
    ) -> Column:
        fields = (
            F.lit(name).alias("problem"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
        return F.when(condition, F.struct(*fields))

    is_node_chunk = F.col("chunk_kind") == "nodes"
    spans = chunks.select(
        *CHUNK_KEY,
        F.when(is_node_chunk, array_length("lon"))
        .otherwise(array_length("faces"))
        .alias("length"),
        F.when(is_node_chunk, array_length("lat")).alias("lat_length"),
    ).distinct()
    start = F.col("start_pos")
    n_lon = F.col("length")
    n_lat = F.col("lat_length")
    expected_start = F.coalesce("reached", F.lit(0))
    problems = F.array(
        problem_when("length_mismatch", n_lon != n_lat, n_lon, n_lat),
        problem_when("gap", start > expected_start, expected_start, start),
        problem_when("overlap", start < expected_start, expected_start, start),
    )
    with_max_end = with_preceding_max(
        spans, ["mesh_id", "chunk_kind"], "start_pos", start + n_lon, "reached"
    )
    return with_max_end.select(*CHUNK_KEY, F.inline(F.array_compact(problems)))


def _id_from_position(name: str) -> Column:
    return (F.col("start_pos") + F.col("pos") + 1).alias(name)


def _explode_node_chunks(chunks: DataFrame) -> DataFrame:
    pairs = chunks.select(
        "mesh_id", "start_pos", F.posexplode(F.arrays_zip("lon", "lat"))
    )
    return pairs.select(
        "mesh_id", _id_from_position("node_id"), "col.lon", "col.lat", "start_pos"
    )


def _explode_face_chunks(chunks: DataFrame, strict: bool) -> DataFrame:
    had_fourth = is_finite(F.get("col", 3))
    rows = chunks.select("mesh_id", "start_pos", F.posexplode("faces"))
    if strict:
        error_message = F.format_string(
            "Mesh %d has a face with four vertices.", "mesh_id"
        )
        rows = rows.where(F.assert_true(~had_fourth, error_message).isNull())
    vertices = (
        truncate_to_long(F.get("col", i)).alias(name) for i, name in enumerate(VERTICES)
    )
    return rows.select(
        "mesh_id",
        _id_from_position("face_id"),
        *vertices,
        had_fourth.alias("had_fourth"),
        "start_pos",
    )


def _deduplicate_by_latest_chunk(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per mesh and id, taken from the chunk with the highest start position."""
    keys = ["mesh_id", id_col]
    value_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.max_by(name, "start_pos").alias(name) for name in value_cols)
    )
