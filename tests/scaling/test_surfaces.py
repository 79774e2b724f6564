import re

from shoalmesh.operators.wave_surface import join_face_heights
from tests.builders import make_grid_mesh, table
from tests.compare import physical_plan, rows


def test_faces_are_exploded_into_time_steps_only_after_last_shuffle(spark):
    nodes, _ = make_grid_mesh(2, 2)
    steps_by_node = {
        1: range(-600, 600),
        2: range(-600, 600, 3),
        3: range(600, -600, -2),
    }
    records = [
        (node, t, node * 1000.0 + t)
        for node, steps in steps_by_node.items()
        for t in steps
    ]

    heights = join_face_heights(
        table(spark, "node_id long, time_id long, hs double", records),
        table(spark, "mesh_faces", [(1, 1, 2, 3), (2, 2, 3, 4)]),
        table(spark, "mesh_nodes", nodes),
    )

    assert not re.search("Exchange.*time_id", physical_plan(heights, "simple"))
    assert rows(heights, "face_id", "xb", "yc", "time_id", "hs_a", "hs_b", "hs_c") == [
        (1, 1.0, 1.0, t, 1000.0 + t, 2000.0 + t, 3000.0 + t)
        for t in range(-594, 600, 6)
    ]
