"""End-to-end tests that chain CLI commands as a user would."""

from itertools import count

import pytest

from shoalmesh.cli import main
from tests.builders import at_hour, node_file, table, time_file
from tests.compare import rows


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()

    def run_command(*args):
        result_path = f"{tmp_path}/result-{next(run_ids)}"
        assert main([*map(str, args), "--save", result_path]) == 0
        return spark.read.parquet(result_path)

    return run_command


def test_pipeline_from_delivered_files_to_wave_values(spark, run, tmp_path):
    inbox, converted, store = (
        tmp_path / name for name in ("inbox", "converted", "store")
    )
    (inbox / "1").mkdir(parents=True)
    (inbox / "1" / "node_file.npz").write_bytes(
        node_file([-1.0, 1.0, 0.0], [0.0, 0.0, 5.0])
    )
    (inbox / "1" / "time_file.npz").write_bytes(time_file())
    start_ms = int(at_hour(0).timestamp() * 1000)
    inputs = {
        "wave_fields": [(1, 1, 1, 1.5), (1, 2, 1, 2.5), (3, 1, 1, 3.5)],
        "nodes_staging": [(3, 0.0, 6.0), (4, 2.0, 2.0)],
        "faces_staging": [(2, 2, 4, 3)],
    }
    for name, records in inputs.items():
        table(spark, name, records).write.parquet(f"{tmp_path}/{name}.parquet")
    box_args = "--box", -2, -1, 2, 1

    run(
        "convert", inbox, converted, "--axis", start_ms, start_ms + 3_600_000, 3_600_000
    )
    loaded = run("load", converted, store, "--mesh-id", 1)
    merged = run("merge", tmp_path, store)
    run("cluster", store)
    box_nodes = run("nodes", store, *box_args)
    nodes_with_counts = run(
        "nodes", store, *box_args, "--method", "bbox", "--face-counts"
    )
    layers = run("export-layers", store, tmp_path / "layers")
    run("load-fields", tmp_path, store)
    updated = run("update-fields", tmp_path, store)
    extract = run(
        "extract-fields", store, tmp_path, "2015-01-01", "2015-01-01T01:00", *box_args
    )
    max_lat = run("sql", store, "SELECT max(geom.bbox.ymax) AS top FROM mesh_faces")
    run("publish", store, tmp_path / "public")
    published = run("sql", tmp_path / "public", "SELECT count(*) AS n FROM nodes")

    assert rows(loaded) == [("mesh_faces", 1, 0), ("nodes", 3, 0), ("times", 2, 0)]
    assert merged.count() == 4
    assert rows(box_nodes) == [(1, -1, 0), (2, 1, 0)]
    assert rows(nodes_with_counts) == [(1, -1, 0, 1), (2, 1, 0, 2)]
    assert rows(layers) == [("faces", 2), ("nodes", 4)]
    assert rows(updated) == []
    assert rows(extract, "node_id", "hs") == [(1, 1.5)]
    assert rows(max_lat) == [(6,)]
    assert rows(published) == [(4,)]


def test_convert_files_accepts_arbitrary_file_names(run, tmp_path):
    node_path, time_path, converted, store = (
        tmp_path / name for name in ("a.npz", "b.npz", "out", "store")
    )
    node_path.write_bytes(node_file([-1.0, 1.0, 0.0], [0.0, 0.0, 5.0]))
    time_path.write_bytes(time_file())

    run("convert-files", node_path, time_path, converted, "--axis", 0, 9, 3)
    loaded = run("load", converted, store)
    replaced_files = run("compact", store, "nodes", "lat", "lon")
    costs = run("scan-costs", store, "--box", -2, -1, 2, 1)

    assert rows(loaded) == [("mesh_faces", 1, 0), ("nodes", 3, 0), ("times", 4, 0)]
    assert replaced_files.count() == run("unused-files", store).count() == 1
    assert rows(costs, "files_read", "rows_read", "n_nodes") == [(1, 3, 2)]


def test_rejected_delivery_returns_nonzero_exit_code(
    spark, awkward_dir, tmp_path, capsys
):
    assert main(["load-staged", awkward_dir, str(tmp_path), "--strict"]) == 1
    assert "repeated_key" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    table(spark, "wave_fields", [(1, 1, 1, 1.0), (1, 1, 2, 2.0)]).write.parquet(
        f"{tmp_path}/inbox"
    )

    assert rows(run("stream", "fields", tmp_path / "inbox", tmp_path / "store")) == [
        ("wave_fields", 1)
    ]


def test_query_prints_nodes_in_custom_box(spark, awkward_dir, capsys):
    assert (
        main(["query", "region_nodes", awkward_dir, "--box", "-61", "89", "-59", "90"])
        == 0
    )
    assert "-60.0|89.99" in capsys.readouterr().out


def test_query_writes_tables_to_output_dir_and_overwrites_on_rerun(
    run, awkward_dir, tmp_path
):
    command = (
        "query",
        "weld_coincident_nodes",
        awkward_dir,
        "--output-dir",
        tmp_path / "kept",
    )

    assert rows(run(*command)) == rows(run(*command))
    table_names = sorted(folder.name for folder in (tmp_path / "kept").iterdir())
    assert table_names == ["mesh_faces", "nodes", "removed_nodes"]


def test_query_rejects_unsupported_option(spark, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="takes no output_dir"):
        main(["query", "mesh_summary", awkward_dir, "--output-dir", str(tmp_path)])
