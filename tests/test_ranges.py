"""Tests for the three range query methods and the data layouts that enable data skipping."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoalmesh import sql
from shoalmesh.functions.boxes import Box
from shoalmesh.jobs import archive, lookups
from shoalmesh.operators import ranges, timings
from shoalmesh.operators.mesh import with_point_geometry
from shoalmesh.queries.checks import node_table_footprint
from shoalmesh.queries.ranges import range_scan_costs
from shoalmesh.regions import STANDARD_RANGES
from shoalmesh.sources.inputs import read_input, read_inputs, read_mesh
from tests.builders import at_hour, table
from tests.compare import list_local_files, physical_plan, rows

TINY_BOX = STANDARD_RANGES["A_tiny"]
TINY_BOX_REVERSED = Box(*TINY_BOX[2:], *TINY_BOX[:2])
NODES = [
    (1, 114.10, 22.25),
    (2, 114.25, 22.25),
    (3, 114.25, 22.35),
    (4, 114.10, 22.35),
    (5, 114.250001, 22.30),
    (6, 114.2501, 22.30),
    (7, 113.70, 22.10),
    (8, 113.00, 22.00),
    (9, 111.00, 19.00),
    (10, 105.00, 5.00),
]
# Expected node ids per method, for TINY_BOX and TINY_BOX_REVERSED respectively.
EXPECTED_NODE_IDS = {
    "tabular": ([1, 2, 3, 4], []),
    "intersects": ([1, 2, 3, 4], [1, 2, 3, 4]),
    "bbox": ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
}


@pytest.fixture
def nodes(spark, store):
    with store.transaction() as txn:
        return txn.replace(
            "nodes", with_point_geometry(table(spark, "mesh_nodes", NODES))
        )


def ids(df) -> list[int]:
    return [node_id for (node_id,) in rows(df, "node_id")]


def fraction_scanned(stored, **spans: tuple) -> float:
    """Return the fraction of rows in row groups whose min/max stats overlap all column ranges."""
    n_read = 0
    for metadata in map(pq.read_metadata, list_local_files(stored)):
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            columns = map(row_group.column, range(row_group.num_columns))
            stats = {c.path_in_schema.rpartition(".")[2]: c.statistics for c in columns}
            if all(
                stats[c].min <= high and low <= stats[c].max
                for c, (low, high) in spans.items()
            ):
                n_read += row_group.num_rows
    return n_read / stored.count()


@pytest.mark.parametrize("method", ranges.METHODS)
def test_methods_differ_on_reversed_bounds_and_float_rounding(spark, nodes, method):
    requests = [
        (n, None, *map(str, box)) for n, box in enumerate((TINY_BOX, TINY_BOX_REVERSED))
    ]
    boxes = ranges.get_valid_boxes(table(spark, "range_boxes", requests))

    joined = ranges.join_boxes_to_nodes(boxes, nodes, method)

    for box_id, (box, expected) in enumerate(
        zip((TINY_BOX, TINY_BOX_REVERSED), EXPECTED_NODE_IDS[method])
    ):
        assert ids(ranges.filter_nodes_in_box(nodes, box, method)) == expected
        assert ids(joined.where(f"box_id = {box_id}")) == expected


@pytest.mark.parametrize("method", ranges.METHODS)
@pytest.mark.parametrize("dropped", ["geom", "nothing"])
def test_box_filter_is_pushed_down_without_shuffle(nodes, method, dropped):
    plan = physical_plan(
        ranges.filter_nodes_in_box(nodes.drop(dropped), TINY_BOX, method).select(
            "node_id"
        )
    )

    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert pushed_filters.count("GreaterThan") == pushed_filters.count("LessThan") == 2
    assert "Exchange" not in plan


def test_unknown_method_raises(nodes):
    with pytest.raises(ValueError, match="Unknown range method"):
        ranges.filter_nodes_in_box(nodes, TINY_BOX, "nearby")


def test_node_is_counted_in_every_containing_range(spark, nodes, tmp_path):
    report = lookups.report_standard_ranges(nodes, str(tmp_path)).collect()

    written = spark.read.parquet(f"{tmp_path}/range_nodes")
    assert report == list(zip([*STANDARD_RANGES, "F_full_mesh"], [4, 6, 7, 8, 9, 10]))
    assert rows(written.groupBy("range_name").count()) == report


@pytest.mark.parametrize(
    "function, method", [("intersects_box", "intersects"), ("bbox_overlaps", "bbox")]
)
def test_sql_functions_match_column_expressions(spark, store, nodes, function, method):
    sql.register_functions(spark)
    sql.register_views(store)

    for point in ("geom", "make_point(lon, lat)"):
        predicate = f"{function}({point}, make_envelope{tuple(TINY_BOX_REVERSED)})"
        assert (
            ids(spark.sql(f"SELECT * FROM nodes WHERE {predicate}"))
            == EXPECTED_NODE_IDS[method][1]
        )


def test_copy_to_catalog_is_idempotent(spark, store, nodes, tmp_path):
    spark.sql(f"CREATE DATABASE hindcast_copy LOCATION '{tmp_path}/database'")

    for _ in range(2):
        sql.copy_to_catalog(store, "hindcast_copy", ["nodes"])

    assert rows(spark.table("hindcast_copy.nodes")) == rows(nodes)


def test_small_box_skips_most_rows_in_clustered_tables(spark, store, given_tables):
    nodes, faces = read_mesh(spark, str(given_tables / "sf0.01"))

    with store.transaction() as txn:
        stored_nodes = lookups.cluster_nodes(txn, nodes)
        stored_faces = lookups.cluster_faces(txn, faces, nodes)

    west, south, east, north = TINY_BOX
    assert rows(stored_nodes.drop("geom")) == rows(nodes)
    assert rows(stored_faces.drop("geom")) == rows(faces)
    assert fraction_scanned(stored_nodes, lon=(west, east), lat=(south, north)) < 0.4
    overlap_ranges = {
        "xmin": (0, east),
        "xmax": (west, 180),
        "ymin": (0, north),
        "ymax": (south, 90),
    }
    assert fraction_scanned(stored_faces, **overlap_ranges) < 0.4


def test_scan_costs_count_files_whose_bounds_overlap_range(spark, tmp_path):
    files = [[(1, 0.0, 0.0), (2, 4.0, 4.0)], [(3, 2.0, 2.0)], [(4, 9.0, 9.0)]]
    for records in files:
        table(spark, "mesh_nodes", records).coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
    boxes = {"some": Box(1, 1, 2, 2), "all": Box(0, 0, 9, 9), "none": Box(5, 5, 6, 6)}

    costs = ranges.estimate_scan_costs(spark.read.parquet(str(tmp_path)), boxes)

    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.parquet"))
    expected = [("all", 3, 3, 4, 4), ("none", 3, 0, 0, 0), ("some", 3, 2, 3, 1)]
    assert rows(costs.drop("bytes_read")) == expected
    assert rows(costs, "range_name", "bytes_read")[:2] == [
        ("all", n_bytes),
        ("none", 0),
    ]


def test_clustering_reduces_scan_cost_without_changing_node_counts(spark, data_dir):
    report = range_scan_costs(spark, data_dir).collect()

    costs = {(row.range_name, row.layout): row for row in report}
    counts = dict(
        ranges.count_nodes_by_range(read_input(spark, data_dir, "mesh_nodes")).collect()
    )
    assert all(
        row.rows_read >= row.n_nodes == counts[row.range_name] for row in costs.values()
    )
    assert (
        costs["A_tiny", "by_location"].rows_read
        < costs["A_tiny", "as_given"].rows_read / 2
    )


def test_time_range_skips_most_archive_rows(spark, store, given_tables):
    table_names = "wave_fields", "mesh_nodes", "time_steps"
    archive.load_fields(
        store, *read_inputs(spark, str(given_tables / "sf0.01"), *table_names)
    )

    assert (
        fraction_scanned(
            store.read("wave_fields"), time_utc=(at_hour(0), at_hour(24 * 30))
        )
        < 0.2
    )


def test_node_table_footprint_counts_all_nodes(spark, data_dir):
    n_rows, data_bytes, total_bytes, *_ = node_table_footprint(spark, data_dir).first()

    assert n_rows == read_input(spark, data_dir, "mesh_nodes").count()
    assert 0 < data_bytes <= total_bytes


def test_timing_reports_are_sorted_by_range_and_method(spark):
    durations_us = {
        ("F_full_mesh", "full_table"): [300],
        ("C_hk_region", "tabular"): [1000],
        ("B_small", "intersects"): [500, 501],
        ("B_small", "bbox"): [1000],
        ("B_small", "tabular"): [0, 0],
        ("A_tiny", "intersects"): [7000],
        ("A_tiny", "bbox"): [4000, 6000],
        ("A_tiny", "tabular"): [1000, 2000, 3000, 10000],
    }
    records = [
        (*key, 1, at_hour(0), at_hour(us / 3.6e9))
        for key, samples in durations_us.items()
        for us in samples
    ]
    runs = table(spark, "query_timings", records)

    summary = timings.summarize_runs(runs).collect()
    comparison = timings.compare_methods(runs).collect()

    assert [row[:2] for row in summary] == list(reversed(durations_us))
    assert summary[0][3:] == (2.5, 4)
    assert comparison == [
        ("A_tiny", 1, 2.5, 5, 7, 2),
        ("B_small", 1, 0, 1, 0.501, None),
    ]
