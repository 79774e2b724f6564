"""Data skew tests in which one node, polygon or rectangle accounts for most of the rows."""

import pytest
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, box_within
from shoalmesh.operators.gap_filling import fill_holes
from shoalmesh.operators.mesh import with_corners
from shoalmesh.operators.overlay import find_overlapping_pairs
from shoalmesh.operators.ranges import count_box_nodes_by_method, build_node_tile_tree
from shoalmesh.operators.requests import compute_request_statistics
from shoalmesh.operators.storm_areas import find_storm_footprints
from shoalmesh.operators.wave_areas import compute_zone_daily_stats
from shoalmesh.operators.wave_surface import compute_surface_means
from shoalmesh.plans.tiles import TILE_BOUNDS
from tests.builders import table
from tests.compare import assert_rows, rows

# Large enough that a quadratic algorithm would not finish in a reasonable time.
HOT_KEY_ROWS = 100_000


@pytest.fixture
def nodes(spark):
    """Return node 0 at the origin and the other nodes one degree apart along latitude 2."""
    return spark.range(HOT_KEY_ROWS + 1).selectExpr(
        "id AS node_id", "double(id) AS lon", "if(id = 0, 0D, 2D) AS lat"
    )


@pytest.fixture
def fan(spark):
    """Return a triangle fan of unit-area faces that share node 0."""
    return spark.range(1, HOT_KEY_ROWS).selectExpr(
        "id AS face_id", "0L AS node_a", "id AS node_b", "id + 1 AS node_c"
    )


def make_skewed_field(spark, hub_hs_expr: str):
    """Build a long time series for node 0 and a 4 m wave height at time 0 for all other nodes."""
    series = spark.range(HOT_KEY_ROWS).selectExpr(
        "0L AS node_id", "id AS time_id", f"{hub_hs_expr} AS hs"
    )
    return series.union(spark.range(1, HOT_KEY_ROWS + 1).selectExpr("id", "0L", "4D"))


def make_hourly_values(spark):
    """Build one row per node, giving node n a 2 m wave height at hour n."""
    return spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS node_id", "timestamp_seconds(3600 * id) AS time_utc", "2D AS hs"
    )


def test_hub_is_filled_only_when_neighbours_have_values(spark, fan):
    filled = fill_holes(make_skewed_field(spark, "double(NULL)"), fan)

    assert filled.count() == HOT_KEY_ROWS
    assert rows(filled.dropna()) == [(0, 0, 4.0, 1)]


def test_hub_forms_one_shared_footprint_and_singletons_at_other_times(
    spark, fan, nodes
):
    sizes = (
        find_storm_footprints(make_skewed_field(spark, "5D"), fan, nodes)
        .groupBy("n_nodes")
        .count()
    )

    assert rows(sizes) == [(1, HOT_KEY_ROWS - 1), (HOT_KEY_ROWS + 1, 1)]


def test_surface_means_include_hub_faces_only_when_all_corners_have_values(
    spark, fan, nodes
):
    means = compute_surface_means(make_skewed_field(spark, "1D"), fan, nodes)

    assert_rows(means, [(0, HOT_KEY_ROWS - 1, HOT_KEY_ROWS - 1, 3.0, 0.0)])


def test_daily_stats_are_computed_for_every_duplicate_zone(spark, nodes):
    corners = (-1, -1), (HOT_KEY_ROWS, -1), (HOT_KEY_ROWS, 3), (-1, 3), (-1, -1)
    ring = ", ".join(f"struct({x}D AS x, {y}D AS y)" for x, y in corners)
    zones = spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS zone_id",
        "'Polygon' AS geom_kind",
        "4326 AS srid",
        f"array({ring}) AS ring",
    )
    values = make_hourly_values(spark).withColumn(
        "time_utc", F.timestamp_seconds(F.lit(0))
    )

    stats = (
        compute_zone_daily_stats(zones, nodes, values)
        .groupBy("n_nodes", "mean_hs", "peak_node_id")
        .count()
    )

    assert rows(stats) == [(HOT_KEY_ROWS, 2.0, 0, HOT_KEY_ROWS)]


def test_request_statistics_handle_one_box_with_many_time_ranges(spark, nodes):
    bounds = "0D AS xmin", "0D AS ymin", f"{HOT_KEY_ROWS}D AS xmax", "2D AS ymax"
    time_range = (
        "timestamp(NULL) AS time_from",
        "timestamp_seconds(3600 * id) AS time_to",
    )
    boxes = spark.range(HOT_KEY_ROWS).selectExpr("id AS box_id", *bounds, *time_range)

    stats = compute_request_statistics(boxes, nodes, make_hourly_values(spark))

    assert (
        stats.where("n_nodes = box_id + 1 AND n_values = n_nodes").count()
        == HOT_KEY_ROWS
    )


def test_finds_overlaps_around_hub(spark, fan, nodes):
    # Add a wider face at the hub and a small face that crosses the edge between faces 1 and 2.
    extra_faces = table(spark, "mesh_faces", [(-1, 0, 7, 9), (-2, -1, -2, -3)])
    extra_nodes = table(
        spark, "mesh_nodes", [(-1, 0.9, 1.0), (-2, 1.1, 1.0), (-3, 1.0, 1.1)]
    )

    pairs = find_overlapping_pairs(
        with_corners(fan.union(extra_faces), nodes.union(extra_nodes))
    )

    assert rows(pairs) == [(-2, 1, 0), (-2, 2, 0), (-1, 7, 2), (-1, 8, 2)]


def test_large_boxes_count_skewed_nodes_without_enumerating_them(spark):
    # A 400 x 400 grid with 1/8 degree spacing, plus many coincident nodes at its centre.
    lon, lat = (
        f"if(id < 160000, {index_expr}, 200) / 8"
        for index_expr in ("id % 400", "id div 400")
    )
    nodes = spark.range(160_000 + HOT_KEY_ROWS).selectExpr(
        "id AS node_id", f"{lon} lon", f"{lat} lat"
    )
    grid_bounds = "id % 50 - 0.5D", "id div 50 - 0.5D", "350D", "350D"
    bounds = (f"({bound}) / 8 AS {name}" for bound, name in zip(grid_bounds, BOUNDS))
    boxes = spark.range(2000).selectExpr("id AS box_id", "'' AS range_name", *bounds)

    counts = count_box_nodes_by_method(boxes, nodes)
    tiles, boundary_nodes = build_node_tile_tree(nodes).cover(
        boxes, BOUNDS, box_within(TILE_BOUNDS, BOUNDS)
    )

    expected = f"(351 - box_id % 50) * (351 - box_id div 50) + {HOT_KEY_ROWS}"
    assert counts.where(f"n_nodes = {expected}").count() == 3 * 2000
    # Each box has about 200,000 nodes. Its boundary is 1,300 nodes long and 1 tile (8 nodes) deep.
    assert tiles.count() + boundary_nodes.count() < 2000 * 1300 * 8
