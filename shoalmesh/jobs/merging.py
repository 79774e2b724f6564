"""Upsert a staged delivery into a stored mesh without a full reload. Rows are never deleted.

Each step operates on an open transaction, so callers can commit several steps atomically. The
steps are idempotent and return the rows they changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.operators.editing import rebuild_polygons
from shoalmesh.operators.mesh import (
    FACE_COLUMNS,
    VERTICES,
    corners_to_polygon,
    with_point_geometry,
    require_single_mesh,
)
from shoalmesh.operators.reports import stacked
from shoalmesh.operators.validation import (
    get_accepted_rows,
    get_rejected_rows,
    validate_faces,
    validate_nodes,
)
from shoalmesh.plans.scratch import materialize
from shoalmesh.sources.store import TableStore, Transaction


def merge_delivery(store: TableStore, nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Upsert staged nodes and faces, keeping all polygons in sync. Returns (tbl, outcome, n)."""
    with store.transaction() as changes:
        require_single_mesh(changes.read("nodes"))
        changed_nodes = merge_nodes(changes, nodes)
        refreshed = refresh_polygons(
            changes, changed_nodes.where(F.col("outcome") == "updated")
        )
        changed_faces = merge_faces(changes, faces, changes.read("nodes"))
    face_outcomes = changed_faces.select("outcome").union(
        refreshed.select(F.lit("reshaped"))
    )
    outcomes = stacked(
        {"nodes": changed_nodes.select("outcome"), "mesh_faces": face_outcomes}
    )
    return outcomes.groupBy("tbl", "outcome").agg(F.count("*").alias("n"))


def merge_nodes(changes: Transaction, staged: DataFrame) -> DataFrame:
    """Upsert valid staged nodes with their geometry. Invalid rows go to rejected_nodes."""
    validated = validate_nodes(staged)
    changes.replace("rejected_nodes", get_rejected_rows(validated, staged.columns))
    return changes.merge(
        "nodes",
        with_point_geometry(get_accepted_rows(validated)),
        ["node_id"],
        lambda matched: matched.where(_differs_from_stored(["lon", "lat"])),
    )


def merge_faces(changes: Transaction, staged: DataFrame, nodes: DataFrame) -> DataFrame:
    """Upsert staged faces that are valid against `nodes`. Invalid rows go to rejected_faces."""
    validated = materialize(validate_faces(staged, nodes))
    changes.replace("rejected_faces", get_rejected_rows(validated, staged.columns))
    return changes.merge(
        "mesh_faces",
        corners_to_polygon(get_accepted_rows(validated)),
        ["face_id"],
        lambda matched: matched.where(_differs_from_stored(VERTICES)),
    )


def refresh_polygons(changes: Transaction, moved_nodes: DataFrame) -> DataFrame:
    """Rebuild stored polygons that use moved nodes. Returns them with `n_moved` and `flipped`."""
    rebuilt = materialize(rebuild_polygons(changes.read("mesh_faces"), moved_nodes))
    changes.merge("mesh_faces", rebuilt.select(*FACE_COLUMNS, "geom"), ["face_id"])
    return rebuilt


def get_moved_nodes(nodes: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the nodes that valid staged rows would move, with their new coordinates."""
    stored = nodes.select("node_id", F.struct("lon", "lat").alias("stored"))
    candidates = get_accepted_rows(validate_nodes(staged)).join(stored, "node_id")
    return candidates.where(_differs_from_stored(["lon", "lat"])).drop("stored")


def preview_node_merge(nodes: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the nodes as they would be after upserting the valid staged rows."""
    valid_nodes = get_accepted_rows(validate_nodes(staged))
    return nodes.join(valid_nodes, "node_id", "left_anti").unionByName(valid_nodes)


def add_merge_outcomes(
    df: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an `outcome` to every row of a merged table: inserted, updated or unchanged."""
    labelled = df.join(changed.select(*keys, "outcome"), list(keys), "left")
    return labelled.fillna("unchanged", ["outcome"])


def _differs_from_stored(columns: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(f"{name} IS DISTINCT FROM stored.{name}" for name in columns)
    )
