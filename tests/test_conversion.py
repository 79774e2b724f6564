"""Tests for converting delivered files and array chunks to tables."""

import json
import math
import sys
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from shoalmesh.jobs import conversion
from shoalmesh.jobs.end_to_end import convert_load_query
from shoalmesh.operators.arrays import (
    FACES,
    LAT,
    LON,
    REQUIRED_VARIABLES,
    TIME,
    assemble_faces,
    assemble_nodes,
)
from shoalmesh.operators.time_axis import TimeAxis, time_steps
from shoalmesh.queries import checks
from shoalmesh.queries import conversion as queries
from shoalmesh.regions import EXAMPLE_REGION
from shoalmesh.sources.decoders import decode_mat
from shoalmesh.sources.deliveries import (
    decode_arrays,
    build_file_table,
    write_delivery_folder,
)
from shoalmesh.sources.store import TableStore
from tests.brute_force import delivery_status, value_range, try_decode_archive
from tests.builders import (
    NAN,
    make_npz_archive,
    at_hour,
    node_file,
    read_records,
    table,
    time_file,
)
from tests.compare import assert_rows, rows

TRIANGLE_NODE_FILE = node_file([114.0, 114.5, 115.0], [22.1, 22.6, 22.2])


def write_deliveries(spark, folder, node_files: dict) -> str:
    records = [
        (mesh_id, at_hour(0), content, time_file())
        for mesh_id, content in node_files.items()
    ]
    write_delivery_folder(table(spark, "mesh_files", records), str(folder))
    return str(folder)


def test_conversion_reports_every_delivery(spark, data_dir):
    expected = []
    for mesh_id, _, node_file, time_file in read_records(data_dir, "mesh_files"):
        status = delivery_status(node_file, time_file)
        stats = [None] * 6
        if status == "ok":
            arrays = try_decode_archive(node_file)
            (xmin, xmax), (ymin, ymax) = value_range(arrays[LON]), value_range(
                arrays[LAT]
            )
            stats = arrays[LON].size, len(arrays[FACES]), xmin, ymin, xmax, ymax
        expected.append((mesh_id, status, *stats))

    assert_rows(queries.convert_mesh_files(spark, data_dir), expected)


def test_catalog_describes_every_array(spark, data_dir):
    expected = [
        (mesh_id, name, *matrix.shape, np.isnan(matrix).sum(), *value_range(matrix))
        for mesh_id, _, node_file, _ in read_records(data_dir, "mesh_files")
        for name, matrix in (try_decode_archive(node_file) or {}).items()
    ]

    assert_rows(queries.ingest_file_arrays(spark, data_dir), expected)


def test_missing_variables_are_reported_with_reason(spark, data_dir):
    expected = []
    for mesh_id, _, *contents in read_records(data_dir, "mesh_files"):
        for (kind, names), content in zip(REQUIRED_VARIABLES.items(), contents):
            arrays = try_decode_archive(content)
            reason = (
                "no_file"
                if content is None
                else "unreadable" if arrays is None else "absent"
            )
            expected += [
                (mesh_id, name, kind, reason) for name in set(names) - set(arrays or ())
            ]

    assert_rows(checks.check_required_variables(spark, data_dir), expected)


def test_resumed_conversion_records_every_delivery_once(spark, data_dir):
    expected = []
    for mesh_id, delivered_at, node_file, _ in read_records(data_dir, "mesh_files"):
        arrays = try_decode_archive(node_file) or {}
        converted = (
            LON in arrays and LAT in arrays and arrays[LON].size == arrays[LAT].size
        )
        run_no = 1 if delivered_at < queries.SECOND_RUN_FROM else 2
        expected.append(
            (mesh_id, converted, run_no, arrays[LON].size if converted else 0)
        )

    assert_rows(queries.resume_file_conversion(spark, data_dir), expected)


def test_files_to_region_nodes_matches_brute_force(spark, data_dir):
    xmin, ymin, xmax, ymax = EXAMPLE_REGION
    expected = []
    for mesh_id, _, node_file, time_file in read_records(data_dir, "mesh_files"):
        if delivery_status(node_file, time_file) != "ok":
            continue
        arrays = try_decode_archive(node_file)
        positions = np.column_stack([arrays[LON].ravel(), arrays[LAT].ravel()])
        corners = np.trunc(arrays[FACES][:, :3])
        corners = corners[((corners >= 1) & (corners <= len(positions))).all(axis=1)]
        if np.isfinite(positions).all():
            expected += [
                (mesh_id, node_id, lon, lat, (corners == node_id).any(axis=1).sum())
                for node_id, (lon, lat) in enumerate(positions.tolist(), start=1)
                if xmin <= lon <= xmax and ymin <= lat <= ymax
            ]

    assert_rows(queries.files_to_region_nodes(spark, data_dir), expected)


def test_hindcast_axis_has_464591_hourly_steps(spark, given_tables):
    steps = queries.export_time_axis(spark, str(given_tables / "sf0.001"))
    steps = steps.toArrow().sort_by("time_id")

    assert steps["time_id"].to_pylist() == list(range(1, 464_592))
    assert steps["epoch_ms"].to_pylist() == list(
        range(0, 464_591 * 3_600_000, 3_600_000)
    )
    assert steps["time_utc"][-1].as_py().isoformat() == "2022-12-31T22:00:00+00:00"


def test_time_axis_ends_on_last_full_step(spark):
    steps = time_steps(spark, TimeAxis(-10, 25, 10))

    assert rows(steps.selectExpr("time_id", "unix_millis(time_utc)")) == [
        (1, -10),
        (2, 0),
        (3, 10),
        (4, 20),
    ]
    assert time_steps(spark, TimeAxis(10, 0, 5)).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        time_steps(spark, TimeAxis(0, 10, 0))


def test_time_axis_is_not_written_without_time_variable(spark, tmp_path):
    deliveries = table(
        spark,
        "mesh_files",
        [(1, at_hour(0), time_file(), make_npz_archive(Time=[1])), (2, at_hour(0))],
    )

    steps = conversion.export_times(
        decode_arrays(build_file_table(deliveries)), str(tmp_path)
    )

    assert steps.isEmpty()
    assert not list(tmp_path.iterdir())


def test_conversion_writes_tables_and_report_and_overwrites_on_rerun(spark, tmp_path):
    faces = [[1.9, 2, 3, 4], [NAN, 0, 9, NAN]]
    second_batch = {
        7: node_file([[1.0], [NAN], [3.25]], [4.0, 5.0, 6.0], faces),
        8: None,
    }
    output = tmp_path / "new folder" / "out"

    for name, files in (
        ("first", {1: TRIANGLE_NODE_FILE}),
        ("second batch", second_batch),
    ):
        conversion.convert_folder(
            spark,
            write_deliveries(spark, tmp_path / name, files),
            str(output),
            axis=None,
        )

    assert rows(spark.read.parquet(f"{output}/nodes")) == [
        (7, 1, 1, 4),
        (7, 2, "nan", 5),
        (7, 3, 3.25, 6),
    ]
    assert rows(spark.read.parquet(f"{output}/mesh_faces")) == [
        (7, 1, 1, 2, 3),
        (7, 2, None, 0, 9),
    ]
    assert rows(spark.read.text(f"{output}/report")) == [
        ("mesh 7: ok, 3 nodes, 2 faces, lon [1.0000, 3.2500], lat [4.0000, 6.0000]",),
        ("mesh 8: unreadable",),
    ]


def test_converts_folder_without_manifest_using_custom_decoder(spark, tmp_path):
    delivery_dir = tmp_path / "inbox" / "42"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "node_file.json").write_text(
        json.dumps({LON: [[1]], LAT: [[2]], FACES: [[1] * 3]})
    )
    (delivery_dir / "time_file.json").write_text(json.dumps({TIME: [[0]]}))

    def decode_json(content):
        return {name: np.array(matrix) for name, matrix in json.loads(content).items()}

    outcomes = conversion.convert_folder(
        spark, str(delivery_dir.parent), str(tmp_path / "out"), decode_json, axis=None
    )

    assert rows(outcomes) == [(42, "ok", 1, 1, 1, 2, 1, 2)]


def test_decoder_import_error_fails_job_instead_of_delivery(spark):
    def decode_without_library(content):
        raise ImportError("a library is missing")

    files = build_file_table(
        table(spark, "mesh_files", [(1, at_hour(0), TRIANGLE_NODE_FILE)])
    )

    with pytest.raises(PySparkException, match="a library is missing"):
        decode_arrays(files, decode_without_library).collect()


def test_decode_mat_selects_library_by_file_version(monkeypatch):
    # Both libraries are stubs, and both file headers are synthetic.
    h5py = SimpleNamespace(File=lambda *_: nullcontext({LON: [1.0, 2.0], "#refs#": {}}))
    scipy_io = SimpleNamespace(
        loadmat=lambda _: {TIME: np.array([object()]), "__header__": b""}
    )
    for name, module in (
        ("h5py", h5py),
        ("scipy", SimpleNamespace(io=scipy_io)),
        ("scipy.io", scipy_io),
    ):
        monkeypatch.setitem(sys.modules, name, module)

    v73_arrays = decode_mat(b"MATLAB 7.3".ljust(512) + b"\x89HDF\r\n\x1a\n")
    v5_arrays = decode_mat(b"MATLAB 5.0")

    assert {name: matrix.tolist() for name, matrix in v73_arrays.items()} == {
        LON: [[1.0, 2.0]]
    }
    assert {name: matrix.size for name, matrix in v5_arrays.items()} == {TIME: 0}


def test_ingest_bounds_chunk_size_and_reports_corrupt_files(spark, tmp_path):
    # The truncated file and the empty file are intentionally corrupt.
    # Both are synthetic test data.
    files = {
        1: make_npz_archive(v=[[1, 2, 3], [4, NAN, 6]]),
        2: TRIANGLE_NODE_FILE[:99],
        3: b"",
    }
    inbox = write_deliveries(spark, tmp_path / "inbox", files)

    catalog = conversion.ingest_arrays(spark, inbox, str(tmp_path), chunk_length=4)

    chunks = spark.read.parquet(f"{tmp_path}/array_chunks")
    assert rows(chunks.selectExpr("start_pos", "size(entries)", "entries[1]")) == [
        (0, 4, 2),
        (4, 2, 6),
    ]
    assert rows(catalog) == [(1, "v", 2, 3, 1, 1, 6)]
    assert rows(spark.read.parquet(f"{tmp_path}/unreadable_files"), "mesh_id") == [
        (2,),
        (3,),
    ]


def test_processed_deliveries_are_skipped_and_uncommitted_run_is_not_visible(
    spark, tmp_path, store
):
    inbox = write_deliveries(
        spark, tmp_path / "inbox", {1: TRIANGLE_NODE_FILE, 2: b"not an archive"}
    )
    conversion.convert_new_deliveries(store, inbox)
    for processed_file in (tmp_path / "inbox").glob("*/node_file.npz"):
        processed_file.unlink()
    write_deliveries(spark, inbox, {3: TRIANGLE_NODE_FILE})

    conversion.stage_new_deliveries(store.begin(), inbox)
    history_after_abort = rows(conversion.get_conversion_history(store))
    conversion.convert_new_deliveries(store, inbox)

    assert history_after_abort == [(1, True, 1, 3), (2, False, 1, 0)]
    assert rows(conversion.get_conversion_history(store)) == [
        *history_after_abort,
        (3, True, 2, 3),
    ]


def test_pipeline_restarts_between_stages_and_reports_skipped_deliveries(
    spark, tmp_path
):
    inbox = write_deliveries(
        spark,
        tmp_path / "inbox",
        {1: TRIANGLE_NODE_FILE, 2: None, 3: node_file([114.0], [math.inf])},
    )
    conversion.convert_folder(spark, inbox, f"{tmp_path}/converted")

    result = convert_load_query(spark, inbox, str(tmp_path))

    loaded_store = TableStore(spark, f"{tmp_path}/loaded")
    assert rows(result) == [(1, 1, 114.0, 22.1, 1), (1, 2, 114.5, 22.6, 1)]
    assert rows(loaded_store.read("skipped_deliveries")) == [
        (2, "unreadable"),
        (3, "bad_coordinate"),
    ]
    assert loaded_store.read("times").count() == 464_591


@pytest.mark.parametrize("length", [1, 3, 10])
def test_node_ids_do_not_depend_on_chunk_boundaries(spark, length):
    lon = [float(value) for value in range(10)]
    chunks = [
        (1, "nodes", i, lon[i : i + length], lon[i : i + length])
        for i in range(0, 10, length)
    ]

    nodes = assemble_nodes(table(spark, "mesh_chunks", reversed(chunks)))

    assert rows(nodes, "node_id", "lon") == list(enumerate(lon, start=1))


def test_quadrilateral_is_truncated_to_triangle_unless_strict(spark):
    chunks = table(
        spark, "mesh_chunks", [(5, "faces", 0, None, None, [[1.0, 2.0, 3.0, 4.0]])]
    )

    assert rows(assemble_faces(chunks), "node_c", "had_fourth") == [(3, True)]
    with pytest.raises(PySparkException, match="Mesh 5 has a face with four vertices"):
        assemble_faces(chunks, strict=True).collect()
