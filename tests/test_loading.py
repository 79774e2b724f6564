"""Tests for store contents after loads and merges, including interrupted and repeated runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoalmesh.jobs import archive
from shoalmesh.sources.inputs import read_inputs
from shoalmesh.sources.store import TableStore
from tests.builders import NAN, at_hour, make_grid_mesh, table
from tests.compare import rows


def read_store_tables(store) -> dict:
    snapshot = store.snapshot()
    return {name: rows(snapshot.read(name)) for name in snapshot}


def make_square_mesh(spark):
    nodes, faces = make_grid_mesh(2, 2)
    return table(spark, "mesh_nodes", nodes), table(spark, "mesh_faces", faces)


def raise_interrupt(_):
    raise KeyboardInterrupt


@pytest.fixture
def dirty_delivery(spark):
    nodes = [
        (3, 0.0, 1.0),
        (1, 0.0, 0.0),
        (2, 2.0, 0.0),
        (4, NAN, 0.0),
        (5, 1.0, 1.0),
        (5, 1.0, 1.0),
    ]
    faces = [(9, 1, 3, 2), (8, 1, 2, 4), (None, 1, 2, 3), (7, 1, 2, 3), (7, 1, 2, None)]
    return (
        table(spark, "nodes_staging", [*nodes, (None, None, 0.0)]),
        table(spark, "faces_staging", faces),
        table(spark, "time_steps", [(1, at_hour(0))]),
    )


def test_load_stores_cleaned_latest_revisions_and_quarantines_invalid_rows(
    spark, store
):
    nodes = make_square_mesh(spark)[0]
    times = table(spark, "time_steps", [(1, at_hour(0))])
    raw = [
        (1, 1, 1, 9.0, 9.0),
        (1, 1, 2, 1.5, -9999.0, NAN, 4.0),
        (2, 1, 1, 2.0),
        (2, 1, 2, NAN),
    ]
    raw += [(99, 1, 1, 1.0), (3, 99, 1, 1.0)]

    archive.load_fields(store, table(spark, "wave_fields", raw * 2), nodes, times)

    stored = store.read("wave_fields").drop("written_at", "time_utc")
    assert rows(stored) == [(1, 1, 2, 1.5, None, None, 4.0)]
    assert rows(store.read("quarantined_fields"), "node_id", "status") == [
        (2, "bad_hs"),
        (3, "unknown_time"),
        (99, "unknown_node"),
    ]


def test_each_superseded_revision_is_counted_once(spark, store):
    tp_by_revision = {-2: 5.0, 1: None, 4: 6.0, 7: 7.0, 9: 8.0}
    raw = [(1, 1, revision, 1.0, tp) for revision, tp in tp_by_revision.items()]
    raw += [(2, 1, 4, 1.0, -9999.0), (2, 1, 9, 1.0, 4.0)]
    nodes = table(spark, "mesh_nodes", [(1, 0.0, 0.0), (2, 1.0, 0.0)])
    times = table(spark, "time_steps", [(1, at_hour(0))])

    report = archive.load_fields(
        store, table(spark, "wave_fields", raw * 2), nodes, times
    )

    assert rows(report) == [
        ("2015-01", "loaded", 2, 2, 2),
        ("2015-01", "superseded", 5, 2, 3),
    ]


def test_incremental_update_matches_full_load(spark, store, awkward_dir):
    raw, nodes, times = read_inputs(
        spark, awkward_dir, "wave_fields", "mesh_nodes", "time_steps"
    )
    in_first_batch = F.xxhash64("node_id", "time_id", "revision") < 0
    full_load_store = TableStore(spark)
    archive.load_fields(full_load_store, raw, nodes, times)
    archive.load_fields(store, raw.where(in_first_batch), nodes, times)

    update_report = archive.update_fields(
        store, raw.where(~in_first_batch), nodes, times
    )
    rerun_report = archive.update_fields(store, raw, nodes, times)

    assert rows(update_report, "outcome") == [("inserted",), ("updated",)]
    assert rows(rerun_report) == []
    assert rows(store.read("wave_fields").dropna(subset="hs")) == rows(
        full_load_store.read("wave_fields")
    )


def test_merge_ignores_duplicates_and_stale_revisions(spark, store):
    batches = [
        [(1, 1, 2, 2.0)],
        [(1, 1, 1, 1.0), (1, 1, 2, 2.0)],
        [(1, 1, 3, None), (2, 1, 1, 5.0)],
    ]
    outcomes = []
    for batch in [*batches, batches[-1]]:
        with store.transaction() as txn:
            changed = archive.merge_fields(txn, table(spark, "wave_fields", batch))
            outcomes.append(rows(changed, "node_id", "outcome"))

    assert outcomes == [[(1, "inserted")], [], [(1, "updated"), (2, "inserted")], []]
    assert rows(store.read("wave_fields"), "node_id", "revision", "hs") == [
        (1, 3, None),
        (2, 1, 5),
    ]
