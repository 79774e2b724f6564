"""Compare components, outlines, distances, footprints and gap filling with brute-force results."""

import random

import pytest

from shoalmesh.operators.components import connected_components
from shoalmesh.operators.outlines import trace_outlines
from shoalmesh.queries import mesh, wave_areas
from tests import brute_force
from tests.builders import make_grid_mesh, read_records, table
from tests.compare import assert_rows


def check_components(spark, data_dir):
    nodes, faces = (
        read_records(data_dir, name) for name in ("mesh_nodes", "mesh_faces")
    )
    assert_rows(
        mesh.mesh_components(spark, data_dir), brute_force.components(nodes, faces)
    )


def check_outlines(spark, data_dir):
    expected = brute_force.outlines(read_records(data_dir, "mesh_faces"))
    assert_rows(mesh.boundary_outlines(spark, data_dir), expected)


def check_distances(spark, data_dir):
    positions = {
        node: (lon, lat) for node, lon, lat in read_records(data_dir, "mesh_nodes")
    }
    faces = read_records(data_dir, "mesh_faces")
    hops = brute_force.boundary_costs(faces, lambda p, q: 1)
    distances_m = brute_force.boundary_costs(
        faces, lambda p, q: brute_force.haversine_m(positions[p], positions[q])
    )
    expected = [(node, distances_m.get(node), hops.get(node)) for node in positions]
    assert_rows(mesh.distance_to_boundary(spark, data_dir), expected)


def check_footprints(spark, data_dir):
    tables = (
        read_records(data_dir, name)
        for name in ("wave_fields", "mesh_faces", "mesh_nodes")
    )
    assert_rows(
        wave_areas.storm_footprints(spark, data_dir), brute_force.footprints(*tables)
    )


def check_filling(spark, data_dir):
    tables = (read_records(data_dir, name) for name in ("wave_fields", "mesh_faces"))
    assert_rows(
        wave_areas.fill_missing_waves(spark, data_dir),
        brute_force.fill_missing_values(*tables),
    )


def check_water_bodies(spark, data_dir):
    nodes, faces = (
        read_records(data_dir, name) for name in ("mesh_nodes", "mesh_faces")
    )
    assert_rows(
        mesh.water_body_summary(spark, data_dir), brute_force.water_bodies(nodes, faces)
    )


def check_tracks(spark, data_dir):
    table_names = "wave_fields", "mesh_faces", "mesh_nodes", "time_steps"
    expected = brute_force.storm_tracks(
        *(read_records(data_dir, name) for name in table_names)
    )
    assert any(start < end for start, _, end, *_ in expected)
    assert_rows(wave_areas.storm_tracks(spark, data_dir), expected)


CHECKS = [
    check_components,
    check_outlines,
    check_distances,
    check_footprints,
    check_filling,
    check_water_bodies,
    check_tracks,
]


@pytest.mark.parametrize("check", CHECKS)
def test_query_matches_brute_force(spark, data_dir, check):
    check(spark, data_dir)


@pytest.mark.usefixtures("large_scale_strategies")
@pytest.mark.parametrize("check", CHECKS)
def test_graphs_exceeding_task_row_limit_match_brute_force(spark, awkward_dir, check):
    check(spark, awkward_dir)


@pytest.mark.usefixtures("large_scale_strategies")
def test_outline_exceeding_task_row_limit_is_fully_traced(spark):
    nodes, faces = make_grid_mesh(300, 2)
    node_ids = random.Random(1).sample(range(10**12), len(nodes) + 1)
    faces = [(face, node_ids[a], node_ids[b], node_ids[c]) for face, a, b, c in faces]

    assert_rows(
        trace_outlines(table(spark, "mesh_faces", faces)), brute_force.outlines(faces)
    )


def test_long_path_graph_is_single_component(spark):
    node_ids = random.Random(2).sample(range(10**12), 12_000)
    edges = table(spark, "node_lo long, node_hi long", zip(node_ids, node_ids[1:]))
    min_id = min(node_ids)

    assert_rows(
        connected_components(edges), [(node_id, min_id) for node_id in node_ids]
    )
