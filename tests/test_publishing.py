"""Tests for on-disk store state: published directories, file cleanup, rejections and layouts."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoalmesh import sql
from shoalmesh.jobs.archive import convert_field_folder
from shoalmesh.operators.ranges import estimate_scan_costs
from shoalmesh.operators.spells import reports_to_spells, join_spells, spells_near
from shoalmesh.sources import store as store_module
from shoalmesh.sources.deliveries import read_delivery_folder, write_delivery_folder
from tests.builders import (
    NAN,
    make_npz_archive,
    at_hour,
    make_grid_mesh,
    node_file,
    table,
)
from tests.compare import rows


@pytest.fixture
def mesh(spark):
    nodes, faces = make_grid_mesh(4, 3)
    records = {
        "mesh_nodes": nodes,
        "mesh_faces": faces,
        "time_steps": [(1, at_hour(23)), (2, at_hour(24))],
    }
    return [table(spark, *entry) for entry in records.items()]


def test_reclaim_deletes_only_replaced_files_from_current_run(
    spark, store, tmp_path, monkeypatch
):
    def overwrite_table(n_rows: int) -> None:
        with store.transaction() as txn:
            txn.replace("a", spark.range(n_rows).coalesce(1))

    overwrite_table(1000)
    # Reset ownership tracking so the first write appears to come from an earlier run.
    monkeypatch.setattr(store_module, "_made_by_store", defaultdict(dict))
    overwrite_table(100)
    store.begin().replace("a", spark.range(10))
    overwrite_table(1)
    unmanaged_files = [
        folder / "notes.txt" for folder in (tmp_path / "store" / "a").iterdir()
    ]
    for file in unmanaged_files:
        file.write_text("not the store's")

    assert not store.reclaim(timedelta(hours=1))
    assert store.snapshot().rows_on_disk("a").count() == 1111
    assert store.reclaim(timedelta(0))["a"] > 0
    assert not store.reclaim(timedelta(0))
    assert (store.snapshot().rows_on_disk("a").count(), store.read("a").count()) == (
        1001,
        1,
    )
    assert store.snapshot().unused_files().count() == 1
    assert len(list((tmp_path / "store" / "_manifests").glob("*.json"))) == 2
    assert all(file.exists() for file in unmanaged_files)


def test_late_report_does_not_rewrite_files_of_unaffected_spells(spark, store):
    def make_spells(*hours):
        reports = [(0, "buoy", at_hour(hour), 0, 0, 0, 3.0) for hour in hours]
        return reports_to_spells(table(spark, "observations", reports)).coalesce(1)

    with store.transaction() as txn:
        unaffected_files = txn.append("spells", make_spells(0, 500)).inputFiles()
        txn.append("spells", make_spells(100, 104))
        txn.absorb(
            "spells",
            make_spells(102),
            ["start_utc", "platform"],
            lambda stored, incoming: spells_near(stored, incoming, 7200),
            lambda partial_spells: join_spells(partial_spells, 7200),
        )

    stored = store.read("spells")
    assert rows(stored.orderBy("start_utc").selectExpr("collect_list(n_obs)")) == [
        ([1, 3, 1],)
    ]
    assert set(unaffected_files) < set(stored.inputFiles())


def test_reads_delivery_missing_from_manifest(spark, tmp_path):
    content = node_file([0.0, 1.0, 0.0], [0.0, 0.0, 1.0])
    deliveries = table(spark, "mesh_files", [(1, at_hour(0), content), (2, at_hour(0))])
    write_delivery_folder(deliveries, str(tmp_path))
    (tmp_path / "3").mkdir()
    (tmp_path / "3" / "node_file.npz").write_bytes(content)

    files = read_delivery_folder(spark, str(tmp_path)).where("file_kind = 'node_file'")

    assert rows(files, "mesh_id") == [(1,), (2,), (3,)]
    assert rows(files.dropna(), "mesh_id") == [(1,), (3,)]


def test_converts_field_files_and_reports_invalid_files(spark, mesh, tmp_path):
    ids = {"NODE_ID": [2**60 + 1, 7], "TIME_ID": [1, 2]}
    files = {
        "a b.npz": make_npz_archive(TP=[[1.5, 2.5], [NAN, 0.0]], **ids),
        "empty.npz": b"",
        "other.npz": make_npz_archive(HS=np.ones((2, 2)), **ids),
        "short.npz": make_npz_archive(TP=np.ones((1, 2)), **ids),
        "unnamed.npz": make_npz_archive(TP=1.0, NODE_ID=NAN, TIME_ID=1),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    daily_stats = convert_field_folder(
        f"{tmp_path}/in", "TP", f"{tmp_path}/out", mesh[2]
    )

    stored, bad_files = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("fields", "bad_files")
    )
    assert rows(stored.drop("time_utc")) == [
        (7, 2, 0),
        (2**60 + 1, 1, 1.5),
        (2**60 + 1, 2, 2.5),
    ]
    assert rows(daily_stats.where("node_id = 7"), "n_values", "n_missing") == [
        (0, 1),
        (1, 0),
    ]
    assert [problem for _, problem in rows(bad_files)] == [
        "unreadable",
        "missing_variable",
        "wrong_shape",
        "bad_ids",
    ]
