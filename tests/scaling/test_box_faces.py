from shoalmesh.operators.mesh import with_corners
from shoalmesh.operators.overlay import join_boxes_to_faces
from shoalmesh.plans import grid
from shoalmesh.session import session_settings
from tests.builders import make_grid_mesh, table
from tests.compare import physical_plan, rows

BOX_SCHEMA = "box_id long, xmin double, ymin double, xmax double, ymax double"


def test_faces_are_not_replicated_per_box_size(spark):
    nodes, faces = make_grid_mesh(33, 33)
    faces_with_corners = with_corners(
        table(spark, "mesh_faces", faces), table(spark, "mesh_nodes", nodes)
    )
    side_lengths = (1, 4, 32)

    joined = join_boxes_to_faces(
        table(spark, BOX_SCHEMA, [(n, 0.0, 0.0, n, n) for n in side_lengths]),
        faces_with_corners,
    )

    assert "Generate" not in physical_plan(joined, "simple")
    contained_counts = joined.where("wholly_inside").groupBy("box_id").count()
    assert rows(contained_counts) == [(n, 2 * n * n) for n in side_lengths]


def test_points_are_not_shuffled_to_cells_without_a_box(spark, nodes, monkeypatch):
    side_lengths = [0.001, 0.25] * 30
    boxes = table(
        spark,
        BOX_SCHEMA,
        [(x, x, 0.0, x + side, side) for x, side in enumerate(side_lengths)],
    )
    shuffled_row_counts = []
    original_join = grid.sized_join

    def count_and_join(probe_df, *args):
        shuffled_row_counts.append(probe_df.count())
        return original_join(probe_df, *args)

    monkeypatch.setattr(grid, "sized_join", count_and_join)
    with session_settings(spark, {"spark.shoalmesh.broadcastRows": "50"}):
        matches = rows(grid.join_points_to_boxes(nodes, boxes), "box_id", "node_id")

    assert matches == [(x, x) for x in range(60)]
    assert sum(shuffled_row_counts) < 600
