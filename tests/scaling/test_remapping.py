import pytest
from pyspark.sql import functions as F

from shoalmesh.operators.mesh import Mesh
from shoalmesh.operators.remapping import (
    find_candidate_face_pairs,
    compute_overlap_weights,
    remap_heights,
)
from tests.builders import make_grid_mesh, table
from tests.compare import assert_rows


def make_mesh(spark, nodes, faces) -> Mesh:
    return Mesh(table(spark, "mesh_nodes", nodes), table(spark, "mesh_faces", faces))


def test_sliver_triangle_is_paired_only_with_nearby_faces(spark):
    source_mesh = make_mesh(spark, *make_grid_mesh(101, 101))
    target_mesh = make_mesh(
        spark, [(1, 0.0, 0.0), (2, 0.5, 0.0), (3, 100.0, 100.0)], [(1, 1, 2, 3)]
    )

    assert (
        find_candidate_face_pairs(source_mesh, target_mesh).count()
        < source_mesh.faces.count() / 5
    )
    assert compute_overlap_weights(source_mesh, target_mesh).agg(
        F.sum("weight")
    ).first()[0] == pytest.approx(1)


def test_local_series_is_remapped_only_to_faces_with_sufficient_coverage(spark):
    nodes, faces = make_grid_mesh(6, 6)
    # The first grid cell covers all of face 1, an eighth of face 2 and 8% of face 3.
    target_mesh = make_mesh(spark, nodes, [(1, 1, 2, 7), (2, 1, 5, 25), (3, 1, 6, 31)])
    global_records = [(node, 0, 1.0) for node, _, _ in nodes]
    local_records = [
        (node, step, 2.0) for node in (1, 2, 7, 8) for step in range(1, 400)
    ]
    values = table(
        spark, "node_id long, time_id long, hs double", global_records + local_records
    )

    remapped = remap_heights(values, make_mesh(spark, nodes, faces), target_mesh)

    expected_local = [
        (face, t, coverage, 2.0)
        for face, coverage in ((1, 1), (2, 0.125))
        for t in range(1, 400)
    ]
    assert_rows(remapped, [(face, 0, 1.0, 1.0) for face in (1, 2, 3)] + expected_local)
