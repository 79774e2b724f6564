"""Query tests on small input tables with hand-computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from shoalmesh.queries.catalog import QUERIES
from shoalmesh.sources.inputs import INPUT_SCHEMAS
from tests.builders import INF, NAN, make_arrow_table, at_hour
from tests.compare import assert_rows

# The unit square split into a counter-clockwise and a clockwise face, plus one unreferenced node.
SQUARE_TABLES = {
    "mesh_nodes": [(1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 0, 1), (5, 3, 2)],
    "mesh_faces": [(10, 1, 2, 3), (11, 1, 4, 3)],
    "time_steps": [(hour, at_hour(hour)) for hour in range(-3, 12)],
}
# Great-circle edge lengths: on the equator or a meridian, at latitude 1, and from (0, 0) to (1, 1).
SIDE_M = 6371008.8 * math.radians(1)
TOP_M = (
    2 * 6371008.8 * math.asin(math.cos(math.radians(1)) * math.sin(math.radians(0.5)))
)
DIAGONAL_M = 6371008.8 * math.acos(math.cos(math.radians(1)) ** 2)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, **tables):
        for name in INPUT_SCHEMAS:
            records = (SQUARE_TABLES | tables).get(name, [])
            pq.write_table(
                make_arrow_table(name, records), tmp_path / f"{name}.parquet"
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_node_series(node_id: int, heights, first: int = 0) -> list[tuple]:
    return [(node_id, step, 1, hs) for step, hs in enumerate(heights, first)]


def make_time_step_field(step: int, *heights) -> list[tuple]:
    return [(node_id, step, 1, hs) for node_id, hs in enumerate(heights, 1)]


def first_of(year: int, month: int = 1) -> datetime:
    return datetime(year, month, 1, tzinfo=UTC)


def test_detects_chunk_overlaps_gaps_and_length_mismatches(ask):
    chunks = [(7, "nodes", 0, [1] * 5, [1] * 5)] * 2 + [(7, "nodes", 2, [1], [1])]
    chunks += [
        (7, "nodes", 5, [1], None),
        (7, "nodes", 9, [], []),
        (7, "faces", 1, None, None, []),
    ]

    assert_rows(
        ask("check_chunks", mesh_chunks=chunks),
        [
            (7, "nodes", 2, "overlap", 5, 2),
            (7, "nodes", 5, "length_mismatch", 1, 0),
            (7, "nodes", 9, "gap", 6, 9),
            (7, "faces", 1, "gap", 0, 1),
        ],
    )


def test_detects_null_and_nan_values(ask):
    nodes = [(1, INF, 999), (None, NAN, 0)]
    faces = [(8, 1, None, 99)] * 2

    assert_rows(
        ask("check_not_null", nodes_staging=nodes, faces_staging=faces),
        [
            ("nodes_staging", None, "node_id", "null"),
            ("nodes_staging", None, "lon", "nan"),
        ]
        + [("faces_staging", 8, "node_b", "null")] * 2,
    )


def test_detects_duplicate_keys(ask):
    nodes = [
        (1, NAN, None),
        (1, NAN, None),
        (1, 0, 0),
        (None, 0, 0),
        (None, 0, 0),
        (2, 0, 0),
    ]

    assert_rows(
        ask(
            "check_unique_keys",
            nodes_staging=nodes,
            time_steps=[(1, at_hour(0)), (2, at_hour(0))],
        ),
        [
            ("nodes_staging", "node_id", 1, 3, 2),
            ("time_steps", "time_utc", 14200704 * 10**8, 2, 2),
        ],
    )


def test_detects_dangling_node_references(ask):
    nodes = [(1, None, None), (None, 0, 0)]
    faces = [(8, 1, 0, None), (None, 1, 1, 2)]

    violations = ask("check_face_references", nodes_staging=nodes, faces_staging=faces)

    assert_rows(violations, [(8, "node_b", 0), (None, "node_c", 2)])


def test_detects_invalid_zone_geometry(ask):
    ring = [(0, 0), (1, 0), (1, 1), (0, 0)]
    zones = [(1, "", "Polygon", 4326, ring), (2, "", "polygon", None, None)]
    zones += [
        (3, "", "Polygon", 4326, ring[:3]),
        (4, "", "Polygon", 4326, [(NAN, 0), *ring]),
    ]

    assert_rows(
        ask("check_zone_geometry", sea_zones=zones),
        [(2, "wrong_kind", 0), (2, "wrong_srid", 0), (2, "too_few_points", 0)]
        + [(3, "too_few_points", 3), (3, "open_ring", 3), (4, "bad_coordinate", 5)],
    )


def test_detects_invalid_observations(ask):
    observations = [(1, "a", at_hour(0), 0, 0, 5, 1)] * 2 + [
        (2, "b", at_hour(0), 999, 0, 5, -9999)
    ]
    observations += [(3, "b", at_hour(0), 0, 0, 0, 0), (4, "b", None, 0, 0, None, 1)]

    assert_rows(
        ask("check_observations", observations=observations).drop("platform"),
        [
            (2, "bad_position"),
            (2, "bad_height"),
            (2, "shared_instant"),
            (3, "shared_instant"),
        ]
        + [(4, "no_time"), (4, "bad_radius")],
    )


def test_mesh_summary(ask):
    bbox_text = "lon [0.0000, 3.0000], lat [0.0000, 2.0000]"

    assert_rows(
        ask("mesh_summary"),
        [(5, 2, 15, 0, 0, 3, 2, bbox_text, at_hour(-3), at_hour(11))],
    )


def test_column_profiles(ask):
    nodes = [(1, 0.0, NAN), (1, -0.0, None), (None, -2.5, NAN)]

    assert_rows(
        ask("table_profile", nodes_staging=nodes)
        .where("tbl = 'nodes_staging'")
        .drop("tbl"),
        [("node_id", 3, 1, 0, 1, 1, 1), ("lon", 3, 0, 0, 2, -2.5, 0)]
        + [("lat", 3, 1, 2, 0, None, None)],
    )


def test_query_cost_regression(ask):
    runs = [
        ("bbox", 0, 1),
        ("bbox", 0, 3),
        ("bbox", 10, 7),
        ("bbox", 10, -1),
        ("tabular", 5, 2),
    ]
    timings = [
        ("", *run, at_hour(0), at_hour(0) + timedelta(milliseconds=ms))
        for *run, ms in runs
    ]

    assert_rows(
        ask("fit_query_cost", query_timings=timings),
        [("bbox", 3, 2, 0.5, math.sqrt(2 / 3)), ("tabular", 1, None, None, None)],
    )


def test_face_quality_metrics(ask):
    faces = [(10, 1, 2, 3), (12, 3, 2, 1), (13, 1, 1, 2)]

    assert_rows(
        ask("face_quality", mesh_faces=faces),
        [
            (10, 0.5, "ccw", math.sqrt(2), 45, None),
            (12, -0.5, "cw", math.sqrt(2), 45, 10),
        ]
        + [(13, 0, "flat", 1, 0, None)],
    )


def test_mesh_edges(ask):
    assert_rows(
        ask("mesh_edges"),
        [
            (1, 2, 1, "boundary", 10, 10, SIDE_M),
            (1, 3, 2, "interior", 10, 11, DIAGONAL_M),
            (1, 4, 1, "boundary", 11, 11, SIDE_M),
            (2, 3, 1, "boundary", 10, 10, SIDE_M),
            (3, 4, 1, "boundary", 11, 11, TOP_M),
        ],
    )


def test_node_resolution(ask):
    assert_rows(
        ask("node_resolution"),
        [
            (1, 2, 3, (2 * SIDE_M + DIAGONAL_M) / 3, 1 / 3),
            (2, 1, 2, SIDE_M, 1 / 6),
            (3, 2, 3, (SIDE_M + TOP_M + DIAGONAL_M) / 3, 1 / 3),
            (4, 1, 2, (SIDE_M + TOP_M) / 2, 1 / 6),
            (5, 0, 0, None, 0),
        ],
    )


def test_density_pyramid(ask):
    pyramid = ask("node_density_pyramid", mesh_nodes=[(1, -0.75, 0), (2, -0.5, 0.25)])

    assert pyramid.count() == 1 + 2 * 10
    assert_rows(
        pyramid.where("zoom < 2"),
        [
            (0, -1, 0, 2, -0.625, 0.125),
            (1, -2, 0, 1, -0.75, 0),
            (1, -1, 0, 1, -0.5, 0.25),
        ],
    )


def test_balanced_tiles(ask):
    # Split by lon: 1 4 2 | 3 5, then 1 4 | 2 and 3 | 5. Split by lat: 1 | 4.
    expected_tiles = [(1, 8, 1), (4, 9, 1), (2, 5, 1), (3, 6, 1), (5, 7, 1)]

    assert_rows(ask("balanced_spatial_tiles"), expected_tiles)


def test_locate_observations(ask):
    points = [(0.75, 0.25), (0.25, 0.75), (1, 1), (2, 2), (999, 999)]
    observations = [
        (obs_id, "a", None, *point) for obs_id, point in enumerate(points)
    ] * 2

    located = ask("locate_observations", observations=observations)

    assert_rows(located, [(0, 10, 1), (1, 11, 1), (2, 10, 2), (3, None, 0)])


def test_interpolation(ask):
    # At (0.75, 0.25), nodes 1, 2 and 3 have barycentric weights 1/4, 1/2 and 1/4.
    fields = (
        make_time_step_field(0, 1, 2, 5)
        + make_time_step_field(1, 5, 6, 9)
        + make_time_step_field(2, 1, NAN, 1)
    )
    observations = [
        (obs_id, "a", at_hour(hours), 0.75, 0.25)
        for obs_id, hours in enumerate([0, 0.25, 1, 1.5])
    ]

    assert_rows(
        ask(
            "interpolate_at_observations", wave_fields=fields, observations=observations
        ),
        [(0, 10, 2.5), (1, 10, 3.5), (2, 10, 6.5)],
    )


def test_model_skill(ask):
    readings = [(0.4, 200, 2), (0.5, 200, 1), (2, 200, 3), (2, 100, 9)]
    observations = [
        (obs_id, "a", at_hour(hours), 0.001, 0, *rest)
        for obs_id, (hours, *rest) in enumerate(readings)
    ]

    skill = ask(
        "model_skill_by_platform",
        wave_fields=make_node_series(1, [1, 2, 3]),
        observations=observations,
    )

    assert_rows(skill, [("a", 3, 2, 2, math.sqrt(2 / 3), 0.5)])


def test_monthly_climate(ask):
    fields = [(1, -1, 1, 4), (1, 0, 1, 1, 6, 350, -9999), (1, 1, 1, 3, NAN, 10, 5)]
    fields += [(1, 2, 1, 9), (1, 2, 2, NAN)]

    assert_rows(
        ask("monthly_wave_climate", wave_fields=fields),
        [(1, 12, 1, 4, 4, None, None, None), (1, 1, 2, 2, 3, 6, 5, 0)],
    )


def test_storm_events(ask):
    fields = make_node_series(1, [2.5, 4, 4, 3.5, 2.4, 3, 3, NAN, 3], first=-2)

    assert_rows(
        ask("storm_events", wave_fields=fields),
        [(1, at_hour(-2), at_hour(1), 4, 4, at_hour(-1), 3.5)],
    )


def test_calm_windows(ask):
    fields = make_node_series(1, [1] * 6 + [1.5] + [1] * 5) + make_node_series(2, [1])

    windows = ask("calm_weather_windows", wave_fields=fields)

    assert_rows(windows, [(1, 12, 1, 6, 0.5), (2, 1, 0, None, 0)])


def test_wave_power(ask):
    # Height squared times period is 10 in December, and 40 twice in January.
    fields = [(1, -1, 1, 1, 10), (1, 0, 1, 2, 10), (1, 1, 1, 2, 10), (1, 2, 1, 9, None)]
    power_coeff_kw = 0.9 * 1.025 * 9.81**2 / (64 * math.pi)

    power = ask("wave_energy_resource", wave_fields=fields)

    assert_rows(power, [(1, 3, 2, 30 * power_coeff_kw, 40 * power_coeff_kw, 1)])


def test_rerun_impact(ask):
    histories = [(1, 2), (3, 1), (NAN, 1), (1, -9999), (5,)]
    fields = [
        (node_id, 0, revision, hs, None, None, None, at_hour(24 * revision))
        for node_id, history in enumerate(histories)
        for revision, hs in enumerate(history, 1)
    ]

    assert_rows(
        ask("rerun_impact", wave_fields=fields),
        [(2, date(2015, 1, 3), 4, 1, 1, -0.5, 2)],
    )


def test_series_gaps(ask):
    fields = (
        make_node_series(1, [NAN, 1, 1, -9999])
        + make_node_series(1, [1], first=5)
        + make_node_series(2, [1])
    )

    assert_rows(
        ask("series_gaps", wave_fields=fields), [(1, at_hour(2), at_hour(5), 2)]
    )


def test_return_levels(ask):
    # The annual maxima 1, 1, 3, 5 and 5 have mean 3 and standard deviation 2.
    steps = [*enumerate(map(first_of, range(2011, 2016))), (5, first_of(2015, 6))]
    fields = make_node_series(1, [1, 1, 3, 5, 5, 4]) + make_node_series(2, [1] * 4)
    scale = 2 * math.sqrt(6) / math.pi
    location = 3 - 0.5772156649 * scale

    assert_rows(
        ask("wave_return_levels", wave_fields=fields, time_steps=steps),
        [
            (
                1,
                5,
                location,
                scale,
                location + 2.2503673273 * scale,
                location + 4.6001492268 * scale,
            )
        ],
    )


def test_wave_height_trends(ask):
    # The three January values give pairwise slopes 2, 1/3 and -1/2; the lone June value has no pair.
    steps = enumerate(
        [first_of(2011), first_of(2012), first_of(2014), first_of(2014, 6)]
    )

    trends = ask(
        "wave_height_trends",
        wave_fields=make_node_series(1, [1, 3, 2, 9]),
        time_steps=steps,
    )

    assert_rows(trends, [(1, 4, 3, 1 / 3, 1 / 3, 1)])


def test_sea_state_occurrence(ask):
    states = [(0.5, 7.9, 360), (0.99, 7, 22.4), (1, 7, 22.5), (1, NAN, 0)]
    fields = [(5, step, 1, *state) for step, state in enumerate(states)] + [
        (99, 0, 1, 1, 1, 1)
    ]

    assert_rows(
        ask("sea_state_occurrence", wave_fields=fields),
        [(3, 2, 1, 7, 0, 2, 2 / 3), (3, 2, 2, 7, 1, 1, 1 / 3)],
    )


def test_hourly_highest_nodes(ask):
    fields = make_time_step_field(0, 2, NAN, 3, 2) + [(99, 0, 1, 9), (1, 99, 1, 9)]

    assert_rows(
        ask("hourly_highest_nodes", wave_fields=fields),
        [
            (0, 1, at_hour(0), 3, 1, 1, 3),
            (0, 2, at_hour(0), 1, 0, 0, 2),
            (0, 3, at_hour(0), 4, 0, 1, 2),
        ],
    )


def test_wave_height_contours(ask):
    contours = ask("wave_height_contours", wave_fields=make_time_step_field(0, 0, 2, 1))

    assert_rows(contours, [(0, 10, 1, 0.5, 0, 1, 1), (0, 10, 2, 1, 0, 1, 0)])


def test_peak_raster(ask):
    # The peak heights define the plane 16 * lon over face 10. Face 11 is missing a peak for node 4.
    raster = ask(
        "peak_wave_raster",
        wave_fields=make_time_step_field(0, 0, 16, 1)
        + make_time_step_field(99, 0, 1, 16),
    )

    assert_rows(raster, [(x, y, 10, x + 0.5) for x in range(16) for y in range(x + 1)])


def test_remap_waves_to_resurvey(ask):
    # Face 20 is half in each source face, face 21 equals face 10, and a quarter of face 22 is in face 10.
    nodes = [
        (1, 0, 0),
        (2, 1, 0),
        (3, 1, 1),
        (4, 0, 1),
        (5, 2, 0),
        (6, 2, 2),
        (7, NAN, 0),
    ]
    faces = [
        (20, 1, 4, 2),
        (21, 2, 3, 1),
        (22, 1, 5, 6),
        (23, 1, 2, 7),
        *[(24, 1, 2, 3)] * 2,
    ]
    fields = make_time_step_field(0, 1, 4, 1, 10) + make_time_step_field(1, 3, 3, 3)
    resurvey_tables = {"nodes_staging": nodes, "faces_staging": faces}

    assert_rows(
        ask("remap_waves_to_resurvey", wave_fields=fields, **resurvey_tables),
        [(20, 0, 1, 3), (21, 0, 1, 2), (22, 0, 0.25, 2)]
        + [(20, 1, 0.5, 3), (21, 1, 1, 3), (22, 1, 0.25, 3)],
    )
