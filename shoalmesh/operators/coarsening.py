"""Mesh coarsening by edge collapse, for overview maps.

Interior nodes are merged into a neighbour wherever all triangles stay well shaped and keep their
orientation. Boundary nodes are never removed and no node moves, so coastlines, islands and the
covered area are preserved exactly. Each task processes a compact tile and keeps its boundary
fixed. The reduced mesh is then retiled so that former tile boundaries can be coarsened too.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.operators.mesh import FACE_COLUMNS
from shoalmesh.operators.repair import TRIANGLE_COLUMNS
from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.limits import compute_task_count
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize_with_count

_SCHEMA = ", ".join(
    f"{name} {'long' if name in FACE_COLUMNS else 'double'}"
    for name in TRIANGLE_COLUMNS
)
# Minimum triangle quality that a merge may produce, where 1 is equilateral and 0 is degenerate.
_MIN_QUALITY = 0.2
# Stop coarsening a tile after this many consecutive rounds without a merge.
_MAX_STALLED_ROUNDS = 4
# Retile and repeat while a sweep retains less than this fraction of the faces.
_RESWEEP_RATIO = 0.7


def coarsen(
    faces: DataFrame, spacing_deg: float, tile_faces: int = 16_000
) -> DataFrame:
    """Coarsen a mesh until its interior nodes are about `spacing_deg` apart.

    `faces` must hold the valid triangles from `repair.split_valid_triangles`. Remaining faces and
    nodes keep their ids. Tiles of at most `tile_faces` faces are split at exact ranks, so the
    result is deterministic and depends only on the mesh and these two parameters.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        columns = tile.sort_by("face_id").select(TRIANGLE_COLUMNS).columns
        coarsened = _coarsen_tile(
            spacing_deg, *(column.to_numpy() for column in columns)
        )
        return pa.table(coarsened, TRIANGLE_COLUMNS)

    while True:
        indexed = with_hilbert_index(
            faces.select(TRIANGLE_COLUMNS), "curve", *triangles.CENTROID
        )
        ranked, n_before = assign_row_numbers(indexed, ["curve", "face_id"], "rank")
        n_tiles = n_before // tile_faces + 1
        tiles = ranked.withColumn(
            "tile", F.expr(f"int(rank div {n_before // n_tiles + 1})")
        )
        partitioned = tiles.repartitionById(
            compute_task_count(faces.sparkSession, n_before), "tile"
        )
        faces, n_faces = materialize_with_count(
            partitioned.groupBy("tile").applyInArrow(process_tile, _SCHEMA)
        )
        if n_tiles == 1 or n_faces >= _RESWEEP_RATIO * n_before:
            return faces


def _coarsen_tile(
    spacing: float, face_ids: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    node_ids, corners = np.unique(np.column_stack(columns[:3]), return_inverse=True)
    corners = corners.reshape(-1, 3)
    positions = np.empty(len(node_ids), dtype=complex)
    positions[corners] = np.column_stack(columns[3::2]) + 1j * np.column_stack(
        columns[4::2]
    )

    src = corners.ravel()
    dst = np.roll(corners, -1, axis=1).ravel()
    is_boundary_edge = ~np.isin(src * len(node_ids) + dst, dst * len(node_ids) + src)
    is_fixed = np.zeros(len(node_ids), dtype=bool)
    is_fixed[src[is_boundary_edge]] = is_fixed[dst[is_boundary_edge]] = True

    rng, stalled_rounds = np.random.default_rng(0), 0
    while stalled_rounds < _MAX_STALLED_ROUNDS:
        corners = _select_merge_targets(corners, positions, is_fixed, spacing, rng)[
            corners
        ]
        is_valid = (corners != np.roll(corners, 1, axis=1)).all(axis=1)
        stalled_rounds = stalled_rounds + 1 if is_valid.all() else 0
        corners, face_ids = corners[is_valid], face_ids[is_valid]
    coordinates = [
        coord for corner in positions[corners].T for coord in (corner.real, corner.imag)
    ]
    return [face_ids, *node_ids[corners].T, *coordinates]


def _select_merge_targets(
    corners: np.ndarray,
    positions: np.ndarray,
    is_fixed: np.ndarray,
    spacing: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Map each node to a nearby neighbour to merge into, or itself. Adjacent nodes never both merge."""
    node, left, right = (np.roll(corners, -shift, axis=1).ravel() for shift in range(3))
    identity = np.arange(len(positions))
    short_edges = np.flatnonzero(
        ~is_fixed[node] & (abs(positions[left] - positions[node]) < spacing)
    )
    candidates = rng.permutation(short_edges)
    target = identity.copy()
    target[node[candidates]] = left[candidates]

    to_left, to_right = (
        positions[end] - positions[target[node]] for end in (left, right)
    )
    sum_squared_lengths = (
        abs(to_left) ** 2 + abs(to_right) ** 2 + abs(to_right - to_left) ** 2
    )
    is_low_quality = (
        2 * np.sqrt(3) * (to_left.conj() * to_right).imag
        < _MIN_QUALITY * sum_squared_lengths
    )
    rejected_nodes = node[
        is_low_quality & (target[node] != left) & (target[node] != right)
    ]
    target[rejected_nodes] = rejected_nodes

    priority = np.where(target == identity, -1, rng.permutation(len(positions)))
    lower_priority_nodes = node[priority[node] < priority[left]]
    target[lower_priority_nodes] = lower_priority_nodes
    return target
