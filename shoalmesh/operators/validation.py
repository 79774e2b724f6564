"""Table constraints as jobs, since Parquet enforces none.

The checks return violations. The screens return every row with a `reason`, which lists its faults
and is null for a sound row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.geometry import SRID
from shoalmesh.functions.numeric import is_finite
from shoalmesh.operators.mesh import (
    CORNERS,
    POSITION_ALIASES,
    VERTICES,
    join_vertex_attributes,
    get_key_columns,
)
from shoalmesh.plans.joins import lookup_join

_MIN_RING_POINTS = 4


def find_missing_values(table: DataFrame, row_id: str) -> DataFrame:
    """One row (row_id, column_name, problem) per null, and per NaN in a floating-point column."""
    problems = []
    for name, kind in table.dtypes:
        problem = F.when(F.isnull(name), "null")
        if kind in ("float", "double"):
            problem = problem.when(F.isnan(name), "nan")
        problems.append(problem.alias(name))
    flagged = table.select(F.col(row_id).alias("row_id"), *problems)
    return flagged.unpivot("row_id", None, "column_name", "problem").where(
        F.isnotnull("problem")
    )


def find_duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Each key value found in several rows, with the counts of those rows and of their versions."""
    versions = (
        table.where(F.isnotnull(key))
        .groupBy(*table.columns)
        .agg(F.count("*").alias("_n"))
    )
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def find_dangling_vertices(faces: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row (face_id, vertex, node_id) per vertex that names no node."""
    vertices = faces.unpivot("face_id", list(VERTICES), "vertex", "node_id")
    named = vertices.select("node_id").dropna()
    unknown = named.distinct().join(
        nodes.select("node_id").distinct(), "node_id", "left_anti"
    )
    return lookup_join(vertices, unknown, ["node_id"], "inner").select(
        *vertices.columns
    )


def polygon_checks() -> dict[str, Column]:
    """The tests that a polygon in the columns geom_kind, srid and ring can fail; none is null."""
    n_points = _ring_length()
    first = F.get("ring", 0)
    last = F.try_element_at("ring", F.lit(-1))
    unusable = F.exists(
        "ring", lambda point: ~(is_finite(point["x"]) & is_finite(point["y"]))
    )
    ends_differ = (first["x"] != last["x"]) | (first["y"] != last["y"])
    return {
        "wrong_kind": ~F.col("geom_kind").eqNullSafe("Polygon"),
        "wrong_srid": ~F.col("srid").eqNullSafe(SRID),
        "too_few_points": n_points < _MIN_RING_POINTS,
        "bad_coordinate": (n_points > 0) & unusable,
        "open_ring": (n_points > 0) & ends_differ & ~unusable,
    }


def find_polygon_problems(polygons: DataFrame, row_id: str) -> DataFrame:
    """One row (id, problem, n_points) per polygon and failed test."""
    problem = explode_failed_checks(polygon_checks()).alias("problem")
    return polygons.select(row_id, problem, _ring_length().alias("n_points"))


def explode_failed_checks(faults: Mapping[str, Column]) -> Column:
    """A generator of one row for every named fault that applies, with its name."""
    return F.explode(F.array_compact(F.array(*_failed_check_labels(faults))))


def validate_keys(table: DataFrame, row_id: str, **faults: Column) -> DataFrame:
    """Screen rows for a null id, an id that any other row has too, and further named `faults`."""
    keys = get_key_columns(table, row_id)
    repeated = (
        table.groupBy(*keys)
        .agg((F.count("*") > 1).alias("_repeated"))
        .where("_repeated")
    )
    faults = {
        "null_key": F.isnull(row_id),
        "repeated_key": F.col("_repeated"),
        **faults,
    }
    reason = F.nullif(F.concat_ws(",", *_failed_check_labels(faults)), F.lit(""))
    return lookup_join(table, repeated, keys).select(
        *table.columns, reason.alias("reason")
    )


def validate_nodes(staged: DataFrame) -> DataFrame:
    """Screen staged nodes: each needs an id of its own and a finite position."""
    return validate_keys(
        staged, "node_id", bad_coordinate=~(is_finite("lon") & is_finite("lat"))
    )


def validate_faces(staged: DataFrame, nodes: DataFrame) -> DataFrame:
    """Screen staged faces: each needs an id of its own and three vertices among `nodes`.

    `nodes` must have unique ids and no null position. The corners' coordinates are added.
    """
    located = join_vertex_attributes(
        validate_keys(staged, "face_id"), nodes, POSITION_ALIASES, "left"
    )
    with_unknown = F.concat_ws(",", "reason", F.lit("unknown_vertex"))
    reason = F.when(has_all_corners(), F.col("reason")).otherwise(with_unknown)
    return located.withColumn("reason", reason)


def validate_times(staged: DataFrame) -> DataFrame:
    """Screen time steps: each needs an id and an instant of its own."""
    by_instant = validate_keys(staged, "time_utc").withColumnRenamed(
        "reason", "_instant_fault"
    )
    screened = validate_keys(
        by_instant, "time_id", bad_instant=F.isnotnull("_instant_fault")
    )
    return screened.drop("_instant_fault")


def has_all_corners() -> Column:
    """Whether an outer lookup of a face's vertices found all three."""
    xa, xb, xc = (F.isnotnull(f"x{corner}") for corner in CORNERS)
    return xa & xb & xc


def get_accepted_rows(screened: DataFrame) -> DataFrame:
    """The sound rows of a screen."""
    return screened.where(F.isnull("reason")).drop("reason")


def get_rejected_rows(screened: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The faulty rows of a screen: the given columns and the reason."""
    return screened.where(F.isnotnull("reason")).select(*columns, "reason")


def _failed_check_labels(faults: Mapping[str, Column]) -> list[Column]:
    return [F.when(applies, name) for name, applies in faults.items()]


def _ring_length() -> Column:
    return F.coalesce(F.array_size("ring"), F.lit(0)).cast("long")
