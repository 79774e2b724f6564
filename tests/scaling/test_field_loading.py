import os

from shoalmesh.jobs.archive import load_fields
from shoalmesh.plans.scratch import materialize
from tests.compare import list_local_files


def test_timestamp_lookup_does_not_shuffle_values(store, fields, nodes, times, written):
    load_fields(store, fields, nodes, times)

    assert store.read("wave_fields").count() == 12_000
    assert "hashpartitioning(time_id" not in written[0].plan


def test_low_cardinality_measures_are_materialized_compactly(spark):
    heights = spark.range(0, 200_000, 1, 1).selectExpr(
        "pmod(xxhash64(id), 4000) / 1000 AS hs"
    )

    assert (
        sum(map(os.path.getsize, list_local_files(materialize(heights)))) < 2 * 200_000
    )
