"""Generate a full set of input tables covering the edge cases that the inputs allow.

IDs are random signed 64-bit integers, so they have no spatial or temporal order. Every table is
skewed: one key or one group of duplicates accounts for about a third of the rows. All data,
including the corrupt files, is synthetic.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    INF,
    NAN,
    make_npz_archive,
    at_hour,
    make_grid_mesh,
    node_file,
    time_file,
)

_HOURS = np.arange(-4 * 8766, 8766)
_EDGE_CASE_MEASURES = [None, NAN, -9999.0, INF, 0.0, -0.0]
_MARCH_2024_HOUR_OFFSET = 80_328


def write_edge_case_tables(output_dir: Path, grid_size: int = 22, seed: int = 7) -> str:
    """Write the input tables for a mesh of `grid_size` by `grid_size` nodes."""
    rng = np.random.default_rng(seed)
    nodes, faces = _generate_mesh(rng, grid_size)
    time_ids = dict(zip(_HOURS.tolist(), _ids(rng, len(_HOURS))))
    node_columns = "node_id lon lat"
    face_columns = "face_id node_a node_b node_c"
    tables = {
        "mesh_nodes": (node_columns, nodes),
        "mesh_faces": (face_columns, faces),
        "nodes_staging": (node_columns, _generate_staged_nodes(rng, nodes)),
        "faces_staging": (face_columns, _generate_staged_faces(rng, faces)),
        "time_steps": (
            "time_id time_utc",
            [(time_id, at_hour(hour)) for hour, time_id in time_ids.items()],
        ),
        "mesh_files": (
            "mesh_id delivered_at node_file time_file",
            _generate_files(rng),
        ),
        "mesh_chunks": (
            "mesh_id chunk_kind start_pos lon lat faces",
            _generate_chunks(rng),
        ),
        "range_boxes": (
            "box_id range_name xmin ymin xmax ymax time_from time_to",
            _boxes(rng, nodes),
        ),
        "sea_zones": (
            "zone_id zone_name geom_kind srid ring",
            _generate_zones(rng, nodes),
        ),
        "query_timings": (
            "range_name method n_nodes started_at ended_at",
            _generate_timings(rng),
        ),
        "wave_fields": (
            "node_id time_id revision hs tp dir_deg wind_speed written_at",
            _fields(rng, nodes, time_ids, grid_size),
        ),
        "observations": (
            "obs_id platform observed_at lon lat radius_m hs_obs received_at",
            _generate_observations(rng, nodes),
        ),
    }
    for table_name, (column_names, records) in tables.items():
        columns = {
            column: pa.array(
                values, pa.int32() if column in ("srid", "revision") else None
            )
            for column, values in zip(column_names.split(), zip(*records))
        }
        shuffled = pa.table(columns).take(rng.permutation(len(records)))
        pq.write_table(shuffled, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _ids(rng, count: int) -> list[int]:
    return rng.integers(-(2**63), 2**63 - 1, count).tolist()


def _with_ids(rng, records) -> list[tuple]:
    return [
        (record_id, *record)
        for record_id, record in zip(_ids(rng, len(records)), records)
    ]


def _random_choice(rng, choices):
    return choices[rng.integers(len(choices))]


def _maybe_inject_anomaly(rng, normal_value, anomalies, probability: float = 0.1):
    return (
        _random_choice(rng, anomalies) if rng.random() < probability else normal_value
    )


def _generate_mesh(rng, grid_size: int) -> tuple[list[tuple], list[tuple]]:
    """Generate a graded mesh with a separate basin, an island, two touching islands and invalid faces."""
    land = {(3, y) for y in range(grid_size)} | {(8, 8), (9, 8), (14, 14), (15, 15)}
    grid_nodes, grid_faces = make_grid_mesh(grid_size, grid_size, land)
    offsets = np.array(grid_nodes)[:, 1:] + rng.uniform(
        -0.15, 0.15, (len(grid_nodes), 2)
    )
    positions = (
        (0.1 * np.sinh(9 * (offsets / (grid_size - 1) - 0.5)) + [114.17, 22.3])
        .round(7)
        .tolist()
    )
    duplicate_node = len(positions) + 1
    positions += [positions[5 * grid_size + 10]] * (len(positions) // 2)
    positions += [
        [114.25, 22.35],
        [114.250001, 22.3],
        [113.650220, 22.4],
        [113.650219, 22.4],
    ]
    positions += [
        [179.99, -16.0],
        [-179.98, -16.0],
        [-60.0, 89.99],
        [-0.0, 0.0],
        [0.0, -0.0],
    ]
    nodes = _with_ids(rng, positions)

    triangles = [
        _maybe_inject_anomaly(rng, (a, b, c), [(a, c, b)]) for _, a, b, c in grid_faces
    ]
    base_node = 5 * grid_size + 11
    triangles += [triangles[40], triangles[300][::-1], (1, 1, 2), (2, 1, 2), (7, 7, 7)]
    triangles += [
        (base_node, duplicate_node, base_node + 1),
        (duplicate_node, base_node + 3, base_node + 2 * grid_size + 1),
    ]
    return nodes, _with_ids(
        rng, [[nodes[n - 1][0] for n in face] for face in triangles]
    )


def _generate_staged_nodes(rng, nodes) -> list[tuple]:
    staged = [
        (
            _maybe_inject_anomaly(rng, node_id, [None, *_ids(rng, 3)], 0.05),
            _maybe_inject_anomaly(
                rng, lon, [lon + 0.3, lon + 1e-13, 1e-320, None, NAN, INF, -INF]
            ),
            _maybe_inject_anomaly(rng, lat, [lat - 0.2, lon, None], 0.05),
        )
        for node_id, lon, lat in nodes[: len(nodes) // 2]
    ]
    return (
        staged
        + [staged[3]] * (len(staged) // 2)
        + [(nodes[9][0], NAN, 1.0), (None,) * 3] * 2
    )


def _generate_staged_faces(rng, faces) -> list[tuple]:
    staged = [
        (
            _maybe_inject_anomaly(rng, face_id, [None, faces[5][0], *_ids(rng, 2)]),
            *_maybe_inject_anomaly(
                rng, (a, b, c), [(b, c, a), (a, a, b), (None, b, c), (a, 0, -1)], 0.2
            ),
        )
        for face_id, a, b, c in faces[: len(faces) // 2]
    ]
    return (
        staged
        + [staged[8]] * (len(staged) // 2)
        + [(faces[20][0], 0, 0, 0), (None,) * 4]
    )


def _generate_files(rng) -> list[tuple]:
    lon = [114.0, 114.1, 114.2, 120.0]
    lat = [22.1, 22.2, 22.1, 22.3]
    valid_node_file = node_file(lon, lat)
    valid_time_file = time_file()
    corrupted = bytearray(valid_node_file)
    corrupted[valid_node_file.index(np.float64(114.1).tobytes())] ^= 1
    large_mesh_coords = rng.uniform([113.0, 21.5], [115.0, 23.0], (7000, 2))
    malformed_faces = [
        [1.9, 2, 3, 4],
        [1, 1, 2, NAN],
        [0, 2, 3, NAN],
        [NAN, 2, 5, NAN],
        [1e30, INF, 1, 1],
    ]
    node_files = [
        valid_node_file,
        node_file(
            large_mesh_coords[:, :1],
            large_mesh_coords[:, 1],
            rng.integers(1, 7001, (5000, 3)),
        ),
        node_file(
            np.float32(lon),
            np.float32(lat),
            malformed_faces,
            depth=[[NAN, NAN]],
            level=[[3, -4]],
        ),
        node_file(np.asfortranarray(np.reshape(lon, (2, 2))), lat),
        node_file([NAN, 114.1, 114.2], [22.1, 22.2, INF]),
        node_file([NAN], [22.0]),
        node_file([], [], np.empty((0, 4))),
        node_file(lon, lat, np.empty((0, 3))),
        node_file(lon, lat, np.empty((0, 0))),
        node_file(lon, lat, np.ones((4, 6))),
        node_file(lon, lat[:3]),
        make_npz_archive(node_lon=lon, node_LAT=lat),
        make_npz_archive(node_LON=lon, node_LAT=lat, TIME=[1]),
        make_npz_archive(),
        valid_node_file[:-30],
        bytes(corrupted),
        b"",
        None,
    ]
    pairs = [(content, valid_time_file) for content in node_files] + [(None, None)]
    pairs += [
        (valid_node_file, content)
        for content in (
            None,
            b"",
            valid_time_file[:50],
            make_npz_archive(Time=[1]),
            valid_node_file,
        )
    ]
    deliveries = [
        (at_hour(_MARCH_2024_HOUR_OFFSET + index % 3 - 1), *pair)
        for index, pair in enumerate(pairs)
    ]
    return _with_ids(rng, deliveries)


def _generate_chunks(rng) -> list[tuple]:
    def generate_values(length: int, anomalies) -> list:
        return [
            _maybe_inject_anomaly(rng, float(rng.integers(99)), anomalies)
            for _ in range(length)
        ]

    chunks = []
    for mesh_id, n_chunks in zip(_ids(rng, 5), (40, 12, 6, 1, 1)):
        starts = {
            _maybe_inject_anomaly(rng, 4 * i, [4 * i + 1, 2**40, 2**20 - 1, 2**20], 0.3)
            for i in range(n_chunks)
        }
        for start in starts:
            length = _maybe_inject_anomaly(rng, 4, [0, 2, 15], 0.3)
            lon = _maybe_inject_anomaly(
                rng, generate_values(length, [None, NAN]), [None, [1.0]]
            )
            lat = _maybe_inject_anomaly(
                rng, generate_values(length, [None, NAN]), [None]
            )
            vertex_anomalies = [None, NAN, INF, -2.7, 2.0**63, -(2.0**63), 2.0**40]
            matrix = [
                generate_values(_random_choice(rng, [0, 2, 3, 4, 5]), vertex_anomalies)
                for _ in range(length)
            ]
            matrix = _maybe_inject_anomaly(
                rng, [_maybe_inject_anomaly(rng, row, [None]) for row in matrix], [None]
            )
            chunks += [(mesh_id, "nodes", start, lon, lat, None)]
            chunks += [(mesh_id, "faces", start, None, None, matrix)]
    complete_mesh = [
        (1, "nodes", 0, [1.0], [2.0], None),
        (1, "faces", 0, None, None, [[1.0, 1.0, 1.0]]),
    ]
    return (
        chunks
        + [chunks[0]] * (len(chunks) // 2)
        + complete_mesh
        + [(2, "nodes", 0, None, None, None)]
    )


def _boxes(rng, nodes) -> list[tuple]:
    bounds = [
        (-180, -90, 180, 90),
        (-1e30, -1e30, 1e30, 1e30),
        (0, 0, 0, 0),
        (40, 40, 41, 41),
    ]
    bounds += [(114.1, 22.25, 114.25, 22.35)] * 40
    for _ in range(80):
        (_, x, y), size = _random_choice(rng, nodes), 10 ** rng.uniform(-4, 0.8)
        x = _maybe_inject_anomaly(rng, x, [x + 1e-7, x - size / 2], 0.6)
        box = (x, y, x + size, y + size * rng.random())
        bounds.append(
            _maybe_inject_anomaly(
                rng, box, [box[2:] + box[:2], (x, y, x, y), (x, 0, x, 80)], 0.3
            )
        )
    malformed = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "114,2",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "１",
        ".",
    ]
    time_bounds = [
        None,
        None,
        at_hour(0),
        at_hour(0.5),
        at_hour(-1),
        at_hour(3),
        at_hour(-700),
        at_hour(-9000),
    ]
    return _with_ids(
        rng,
        [
            (
                _random_choice(rng, [None, "", "bay", ' a "b", c\n', "海"]),
                *(
                    _maybe_inject_anomaly(
                        rng,
                        _random_choice(rng, [repr(v), f"  {v:+.17e} "]),
                        malformed,
                        0.03,
                    )
                    for v in box
                ),
                _random_choice(rng, time_bounds),
                _random_choice(rng, time_bounds),
            )
            for box in bounds
        ],
    )


def _generate_zones(rng, nodes) -> list[tuple]:
    rings = []
    for n_points in [700, *rng.integers(3, 14, 30)]:
        (_, x, y), size = _random_choice(rng, nodes), 10 ** rng.uniform(-1.5, 0.7)
        angles = np.sort(rng.uniform(0, 2 * np.pi, n_points))
        angles = _maybe_inject_anomaly(
            rng, angles, [angles[::-1], rng.permutation(angles)], 0.5
        )
        points = complex(x, y) + size * rng.uniform(0.3, 1, n_points) * np.exp(
            1j * angles
        )
        ring = [(point.real, point.imag) for point in points.tolist()]
        square = [
            (x, y),
            (x + size, y),
            (x + size, y + size),
            (x, y + size),
            (x, y + size),
        ]
        rings.append(
            _maybe_inject_anomaly(
                rng, ring, [square, [(x, y), *ring], [(x, y)] * 3], 0.3
            )
        )
    closed_rings = [
        [{"x": x, "y": y} for x, y in ring + ring[:1]]
        for ring in rings + [rings[1]] * 15
    ]
    ring = closed_rings[2]
    invalid_rings = [
        None,
        [],
        ring[:-1],
        [ring[0], ring[1], ring[0]],
        [ring[0], None, *ring[1:]],
    ]
    invalid_rings += [
        [{"x": NAN, "y": 1.0}, *ring],
        [*ring, {"x": 1.0, "y": None}],
        [ring[0]],
    ]
    zones = [("zone", "Polygon", 4326, ring) for ring in closed_rings + invalid_rings]
    zones += [
        (None, None, None, None),
        ("", "polygon", 4326, ring),
        ("", "Polygon", 3857, ring),
    ]
    return _with_ids(rng, zones)


def _generate_timings(rng) -> list[tuple]:
    runs = [
        (
            _random_choice(
                rng,
                ["A_tiny", "E_large_coastal", "F_full_mesh", "a_tiny", " A_tiny", None],
            ),
            _random_choice(
                rng, ["tabular", "bbox", "intersects", "full_table", "Tabular", None]
            ),
            _random_choice(rng, [None, 0, 7, 2**20]),
            _maybe_inject_anomaly(rng, at_hour(0), [None, at_hour(1e-6)]),
            _maybe_inject_anomaly(
                rng, at_hour(rng.uniform(0, 1e-6)), [None, at_hour(0), at_hour(2)]
            ),
        )
        for _ in range(500)
    ]
    runs += [
        ("idle", method, 1, at_hour(0), at_hour(0))
        for method in ("tabular", "bbox", "intersects", "x")
    ]
    return runs + [("A_tiny", "bbox", 7, at_hour(0), at_hour(1e-7))] * 250


def _fields(rng, nodes, time_ids, grid_size: int) -> list[tuple]:
    node_ids = [node[0] for node in nodes]
    keys = {(node, time_ids[hour]) for node in node_ids for hour in (-1, 0, 1)}
    keys |= {(node, 5) for node in node_ids[: 4 * grid_size]} | {
        (5, time_ids[0]),
        (5, 5),
    }
    multi_year_hours = [
        -8766 * year - 100 + hour for year in range(4) for hour in range(6)
    ]
    keys |= {
        (node_ids[n], time_ids[hour])
        for n in (0, 1, grid_size, grid_size + 1)
        for hour in multi_year_hours
    }
    keys |= {(node_ids[0], time_ids[hour]) for hour in range(-800, 700) if hour % 97}
    # Add a region of missing values many nodes deep, and a time step with only missing values.
    missing_keys = {
        (node, time_ids[1]) for node in node_ids[grid_size * 6 : grid_size * 19]
    }
    missing_keys |= {(node, time_ids[-2000]) for node in node_ids[:9]}

    records = []
    for key in sorted(keys | missing_keys):
        for revision in _maybe_inject_anomaly(rng, [1], [[1, 2], [1, 2, 3], [3]], 0.2):
            base_measures = (
                NAN if key in missing_keys else round(rng.uniform(1, 6.2), 1),
                round(rng.uniform(3, 15), 1),
                _random_choice(
                    rng, [0.0, 360.0, 22.5, 180.0, 350.0, round(rng.uniform(0, 360), 1)]
                ),
                round(rng.uniform(0, 30), 1),
            )
            measures = [
                _maybe_inject_anomaly(rng, value, _EDGE_CASE_MEASURES, 0.05)
                for value in base_measures
            ]
            measures[0] = NAN if key in missing_keys else measures[0]
            written_at = at_hour(
                _MARCH_2024_HOUR_OFFSET + 24 * int(rng.integers(17, 24))
            )
            records.append((*key, revision, *measures, written_at))
    return records + [records[10]] * (len(records) // 2)


def _generate_observations(rng, nodes) -> list[tuple]:
    distant_positions = [
        (0.0, 0.0),
        (180.0, -16.0),
        (-180.0, -16.0),
        (120.0, 90.0),
        (-65.0, -22.0),
        (90.0, 22.0),
    ]
    invalid_positions = [(999.0, 999.0), (NAN, 22.0), (114.0, None), (22.0, 114.0)]
    records = []
    for index in range(450):
        _, x, y = _random_choice(rng, nodes[: len(nodes) * 2 // 3 + 20])
        position = _maybe_inject_anomaly(
            rng, (x + rng.normal(0, 0.02), y + rng.normal(0, 0.02)), [(x, y)]
        )
        is_buoy = index % 3 == 0
        hours = rng.uniform(-400, 400) if is_buoy else rng.uniform(-1.6, 1.6)
        records.append(
            (
                (
                    "buoy"
                    if is_buoy
                    else _random_choice(
                        rng, ["ship", "Ship", "ship ", "", f"pass {index // 20}"]
                    )
                ),
                _maybe_inject_anomaly(
                    rng,
                    at_hour(hours),
                    [
                        None,
                        at_hour(0),
                        at_hour(-0.5),
                        at_hour(-1),
                        at_hour(4),
                        at_hour(6),
                    ],
                    0.3,
                ),
                *(
                    (114.2, 22.31)
                    if is_buoy
                    else _maybe_inject_anomaly(
                        rng, position, distant_positions + invalid_positions, 0.2
                    )
                ),
                _maybe_inject_anomaly(
                    rng, 10 ** rng.uniform(3, 5), [*_EDGE_CASE_MEASURES, 3e7], 0.2
                ),
                _maybe_inject_anomaly(
                    rng, round(rng.uniform(1, 6), 1), _EDGE_CASE_MEASURES
                ),
                at_hour(500),
            )
        )
    records = _with_ids(rng, records)
    return records + records[:30] + [records[1]] * 200
