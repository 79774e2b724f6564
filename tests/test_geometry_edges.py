"""Hand-computed geometry edge cases: boundaries, vertices and degenerate shapes."""

import math
from itertools import pairwise

import numpy as np
import pytest

from shoalmesh.functions.boxes import Box
from shoalmesh.jobs import exports
from shoalmesh.operators import hubs, overlay, proximity
from shoalmesh.operators.mesh import Mesh, with_corners
from shoalmesh.operators.zones import ZoneIndex
from tests.builders import make_grid_mesh, table
from tests.compare import assert_rows, rows

TRIANGLE_SCHEMA = (
    "face_id long, xa double, ya double, xb double, yb double, xc double, yc double, "
    "node_a long, node_b long, node_c long"
)
BOX_SCHEMA = "box_id long, xmin double, ymin double, xmax double, ymax double"

# (box, intersects, intersection area) for the triangle (0, 0), (4, 0), (0, 4).
BOX_CASES = [
    ((1, 1, 1.5, 1.5), True, 0.25),
    ((5, 5, -1, -1), True, 8),
    ((-1, 1, 5, 2), True, 2.5),
    ((2, 2, 3, 3), True, 0),
    ((4, -1, 5, 0), True, 0),
    ((1, 1, 1, 1), True, 0),
    ((2.5, 2.5, 4, 4), False, 0),
    ((1, 1, 4, 4), True, 2),
]


@pytest.mark.parametrize("corners", [(0, 0, 4, 0, 0, 4), (0, 0, 0, 4, 4, 0)])
def test_box_triangle_intersection_ignores_winding_order(spark, corners):
    faces = table(spark, TRIANGLE_SCHEMA, [(1, *corners)])
    boxes = table(
        spark, BOX_SCHEMA, [(n, *case[0]) for n, case in enumerate(BOX_CASES)]
    )

    matches = rows(overlay.join_boxes_to_faces(boxes, faces), "box_id", "wholly_inside")
    areas = overlay.compute_box_coverage(boxes, faces).select("box_id", "mesh_area")

    assert matches == [(n, n == 1) for n, case in enumerate(BOX_CASES) if case[1]]
    assert_rows(areas, [(n, case[2]) for n, case in enumerate(BOX_CASES)])


def test_degenerate_faces_intersect_boxes_as_segments_and_points(spark):
    faces = table(
        spark, TRIANGLE_SCHEMA, [(1, 0, 0, 2, 2, 4, 4), (2, 3, 1, 3, 1, 3, 1)]
    )
    boxes = table(
        spark, BOX_SCHEMA, [(1, 2.5, 0, 4, 2), (2, 0, 2.5, 2, 4), (3, 0.5, 1, 1.5, 1)]
    )

    assert rows(overlay.join_boxes_to_faces(boxes, faces)) == [
        (1, 2, True),
        (3, 1, False),
    ]


def test_faces_overlap_only_when_interiors_intersect(spark):
    faces = [
        (1, 0, 0, 4, 0, 0, 4, 1, 2, 3),
        (2, 0, 0, 0, 4, 4, 0, 1, 3, 2),
        (3, 1, 1, 2, 1, 1, 2, 4, 5, 6),
        (4, 2, 2, 4, 4, 0, 4, 7, 8, 9),
        (5, 4, 0, 5, 0, 5, 1, 2, 10, 11),
        (6, 0, 0, 1, 1, 2, 2, 1, 4, 7),
    ]

    pairs = overlay.find_overlapping_pairs(table(spark, TRIANGLE_SCHEMA, faces))

    assert rows(pairs) == [(1, 2, 3), (1, 3, 0), (2, 3, 0)]


def test_zones_include_boundary_and_follow_even_odd_rule(spark):
    square = [(0, 0), (4, 0), (4, 4), (0, 4)]
    rings = {
        1: [(0, 0), (4, 4), (4, 0), (0, 4)],
        2: [(2, 0), (4, 2), (2, 4), (0, 2)],
        3: square + square,
    }
    contains = {
        1: lambda x, y: abs(y - 2) <= abs(x - 2),
        2: lambda x, y: abs(x - 2) + abs(y - 2) <= 2,
        3: lambda x, y: x in (0, 4) or y in (0, 4),
    }
    zones = [(n, None, "Polygon", 4326, ring + ring[:1]) for n, ring in rings.items()]
    nodes, _ = make_grid_mesh(5, 5)

    members = ZoneIndex(table(spark, "sea_zones", zones)).holding(
        table(spark, "mesh_nodes", nodes)
    )

    assert rows(members) == [
        (n, *node) for n in rings for node in nodes if contains[n](*node[1:])
    ]


def test_proximity_search_crosses_antimeridian_and_pole(spark):
    nodes = [
        (1, -179.999, 0.0),
        (2, 180.002, 0.0),
        (3, 179.0, 0.0),
        (4, -170.0, 89.999),
        (5, 7.0, 8.0),
    ]
    points = [(1, 179.999, 0.0, 500.0), (2, 10.0, 89.999, 500.0), (3, 7.0, 8.0, 0.0)]
    nodes = table(spark, "mesh_nodes", nodes)
    points = table(spark, "id long, lon double, lat double, radius_m double", points)

    matches = rows(proximity.find_nodes_within_radius(points, nodes), "id", "node_id")

    assert matches == [(1, 1), (1, 2), (2, 4), (3, 5)]
    assert (
        rows(
            proximity.find_nearest_nodes(points, nodes, 9, "radius_m"), "id", "node_id"
        )
        == matches
    )


def test_knn_returns_all_nodes_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    nodes = table(spark, "mesh_nodes", [(7, 1.0, 1.0), (3, 1.0, 1.0)])

    nearest = proximity.find_nearest_nodes(
        table(spark, "lon double, lat double", [(-179.0, -1.0)]), nodes, 3
    )

    assert rows(nearest, "nearness", "node_id") == [(1, 3), (2, 7)]


@pytest.fixture
def seamed(spark) -> Mesh:
    nodes = [
        (10, 0.0, 0.0),
        (20, 1.0, 0.0),
        (30, 0.0, 1.0),
        (40, 1.0, 0.0),
        (50, 9.0, 9.0),
    ]
    faces = [(5, 10, 20, 30), (6, 40, 50, 30), (7, 10, 20, 40)]
    return Mesh(table(spark, "mesh_nodes", nodes), table(spark, "mesh_faces", faces))


def test_welding_writes_repaired_mesh_and_is_idempotent(spark, seamed, tmp_path):
    welded = exports.export_welded(seamed, f"{tmp_path}/once")
    rewelded = exports.export_welded(welded, f"{tmp_path}/twice")

    assert rows(spark.read.parquet(f"{tmp_path}/once/removed_nodes")) == [(40, 20)]
    assert (
        rows(welded.nodes, "node_id")
        == rows(rewelded.nodes, "node_id")
        == [(10,), (20,), (30,), (50,)]
    )
    assert rows(welded.faces) == [(5, 10, 20, 30, False), (6, 20, 50, 30, True)]
    assert rows(rewelded.faces) == [(5, 10, 20, 30, False), (6, 20, 50, 30, False)]


def test_submesh_preserves_source_ids(seamed, tmp_path):
    submesh = exports.export_submesh(seamed, Box(0, 0, 1, 0), str(tmp_path))

    assert rows(submesh.nodes) == [(1, 10, 0, 0), (2, 20, 1, 0), (3, 40, 1, 0)]
    assert rows(submesh.faces) == [(1, 7, 1, 2, 3)]


def test_renumbering_preserves_mesh_and_assigns_consecutive_ids_to_neighbours(
    spark, tmp_path
):
    nodes, faces = make_grid_mesh(8, 8)
    nodes.append((-(2**40), 3.0, 3.0))
    faces.append((2**40, 1, 1, 2))
    mesh = Mesh(table(spark, "mesh_nodes", nodes), table(spark, "mesh_faces", faces))

    new_nodes, new_faces = map(rows, exports.export_renumbered(mesh, str(tmp_path)))

    source_ids = {new: old for new, old, _, _ in new_nodes}
    assert list(source_ids) == list(range(1, len(nodes) + 1))
    assert [face[0] for face in new_faces] == list(range(1, len(faces) + 1))
    assert sorted(node[1:] for node in new_nodes) == sorted(nodes)
    assert (
        sorted((old, *map(source_ids.get, corners)) for _, old, *corners in new_faces)
        == faces
    )
    assert max(math.dist(p[2:], q[2:]) for p, q in pairwise(new_nodes)) == 1


def test_exported_layers_include_attributes_wkt_and_srid(seamed, tmp_path):
    exports.export_layers(seamed, str(tmp_path))

    lines = {
        line
        for file in tmp_path.glob("*/*.csv")
        for line in file.read_text().splitlines()
    }
    ring = "0.0000000 0.0000000,1.0000000 0.0000000,0.0000000 1.0000000,0.0000000 0.0000000"
    assert {
        "node_id,lon,lat,wkt,srid",
        "50,9.0,9.0,POINT(9.0000000 9.0000000),4326",
    } < lines
    assert {
        "face_id,node_a,node_b,node_c,wkt,srid",
        f'5,10,20,30,"POLYGON(({ring}))",4326',
    } < lines


def test_hub_optimization_does_not_change_overlap_results(spark, monkeypatch):
    rng = np.random.default_rng(5)
    positions = [(0, 0), (1, 0), (0, 0), *rng.integers(-6, 7, (40, 2)).tolist()]
    vertices = rng.integers(0, len(positions), (360, 3))
    vertices[:270, 0] %= 3
    nodes = table(
        spark, "mesh_nodes", [(n, *position) for n, position in enumerate(positions)]
    )
    faces = table(
        spark, "mesh_faces", [(n, *ids) for n, ids in enumerate(vertices.tolist())]
    )
    triangles = with_corners(faces, nodes)

    assert rows(hubs.with_hubs(triangles).select(hubs.HUB_KEY).dropna().distinct()) == [
        (0, 0),
        (1, 0),
    ]
    optimized_pairs = rows(overlay.find_overlapping_pairs(triangles))
    monkeypatch.setattr(overlay, "with_hubs", lambda faces: None)

    assert optimized_pairs == rows(overlay.find_overlapping_pairs(triangles))
