"""Tests for restarts, replays and late data. Full streams are compared with SQL elsewhere."""

import pytest
from pyspark.errors import StreamingQueryException

from shoalmesh.operators.zones import ZoneIndex
from shoalmesh.sources.store import Transaction
from shoalmesh.streaming import meshes, observations, waves
from shoalmesh.streaming.arrivals import write_backlog, read_input_stream
from tests.builders import at_hour, table
from tests.compare import assert_rows, rows


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a streaming job on two batches, restarting it after an injected failure in each.

    The first batch fails before its commit and the second immediately after.
    """
    input_dir = str(tmp_path / "inbox")
    original_commit = Transaction.commit

    def fail_before_commit(txn):
        raise RuntimeError("stopped")

    def fail_after_commit(txn):
        original_commit(txn)
        raise RuntimeError("stopped")

    def run(start_query, table_name, first_batch, second_batch):
        for records, failing_commit in (
            (first_batch, fail_before_commit),
            (second_batch, fail_after_commit),
        ):
            write_backlog(
                table(spark, table_name, records).coalesce(1), input_dir, min_files=1
            )
            with monkeypatch.context() as patch:
                patch.setattr(Transaction, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query(
                        read_input_stream(spark, input_dir, table_name)
                    ).awaitTermination()
            start_query(
                read_input_stream(spark, input_dir, table_name)
            ).awaitTermination()

    return run


def make_observation(obs_id, hours, hs=3.0, platform="buoy"):
    return obs_id, platform, at_hour(hours), 0.5, 0.25, None, hs


def test_chunk_ingestion_fills_gaps_and_prefers_higher_start_offset(store, feed):
    high_offset_chunk = (1, "nodes", 2, [30.0], [30.0])
    invalid_chunk = (2, "nodes", 0, [1.0], None)
    remaining_chunks = [
        (1, "nodes", 0, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]),
        (1, "faces", 0, None, None, [[1.0]]),
    ]

    feed(
        lambda chunks: meshes.start_chunk_ingestion(chunks, store),
        "mesh_chunks",
        [high_offset_chunk, invalid_chunk],
        [*remaining_chunks, high_offset_chunk, invalid_chunk],
    )

    assert rows(store.read("nodes"), "node_id", "lon") == [(1, 1), (2, 2), (3, 30)]
    assert rows(store.read("quarantined_chunks"), "mesh_id", "reason") == [
        (2, "null_list")
    ]
    assert rows(meshes.get_assembly_progress(store)) == [
        (1, 3, 1, 0, 0, True),
        (2, 0, 0, 0, 0, False),
    ]


def test_upsert_keeps_highest_revision_regardless_of_arrival_order(store, feed):
    feed(
        lambda fields: waves.start_field_upsert(fields, store),
        "wave_fields",
        [(1, 1, 2, -9999.0), (2, 1, 1, 1.0)],
        [(1, 1, 1, 5.0), (2, 1, 3, 2.0)],
    )

    assert rows(store.read("wave_fields"), "node_id", "revision", "hs") == [
        (1, 2, None),
        (2, 3, 2),
    ]


def test_daily_aggregation_deduplicates_wave_fields(spark, store, feed):
    nodes = table(spark, "mesh_nodes", [(1, 0.0, 0.0)])
    time_steps = table(spark, "time_steps", [(1, at_hour(0)), (2, at_hour(23))])

    feed(
        lambda fields: waves.start_range_aggregation(fields, nodes, time_steps, store),
        "wave_fields",
        [(1, 1, 1, 1.0)],
        [(1, 1, 1, 1.0), (1, 2, 1, 3.0)],
    )

    assert rows(waves.get_range_daily_stats(store)) == [
        ("F_full_mesh", at_hour(0).date(), 1, 2, 2, 3)
    ]


def test_window_aggregation_deduplicates_observations(spark, store, feed):
    ring = [(0, 0), (1, 0), (1, 1), (0, 0)]
    zones = ZoneIndex(table(spark, "sea_zones", [(9, None, "Polygon", 4326, ring)]))

    feed(
        lambda obs_df: observations.start_zone_aggregation(obs_df, zones, store),
        "observations",
        [make_observation(1, 3, hs=4.0)],
        [make_observation(1, 3, hs=4.0), make_observation(2, 2.9, hs=2.0)],
    )

    assert_rows(
        observations.get_zone_window_stats(store),
        [
            (9, at_hour(-3), 1, 2.0, 2.0),
            (9, at_hour(0), 2, 3.0, 4.0),
            (9, at_hour(3), 1, 4.0, 4.0),
        ],
    )


def test_late_observation_merges_two_spells(store, feed):
    feed(
        lambda obs_df: observations.start_spell_tracking(obs_df, store),
        "observations",
        [
            make_observation(1, 0),
            make_observation(2, 4, hs=5.0),
            make_observation(3, 6.001),
            make_observation(4, 1, platform="ship"),
        ],
        [
            make_observation(5, 2),
            make_observation(1, 0),
            make_observation(6, 5, hs=2.4),
        ],
    )

    assert_rows(
        store.read("spells"),
        [
            ("buoy", at_hour(0), at_hour(4), 3, 5.0),
            ("buoy", at_hour(6.001), at_hour(6.001), 1, 3.0),
            ("ship", at_hour(1), at_hour(1), 1, 3.0),
        ],
    )
