"""Tests for ranking, join strategies, data layout and intermediate tables."""

import math
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, Box
from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.grid import (
    join_points_to_boxes,
    join_intersecting_boxes,
    self_join_intersecting_boxes,
)
from shoalmesh.plans.joins import (
    build_key_range_filter,
    lookup_join,
    prefilter_by_keys,
    salted_join,
    sized_join,
)
from shoalmesh.plans.ordering import (
    compute_exact_percentiles,
    with_preceding_max,
    assign_row_numbers,
)
from shoalmesh.plans.scratch import (
    keeps_only_result,
    materialize,
    get_scratch_root,
    staging,
)
from shoalmesh.session import session_settings
from shoalmesh.sources.filesystem import Folder
from tests.builders import table
from tests.compare import assert_rows, physical_plan, rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
BOX_SCHEMA = "id long, xmin double, ymin double, xmax double, ymax double"


@pytest.fixture
def many_partitions(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        yield


@pytest.fixture(
    params=[("200000", "1000000"), ("0", "1000000"), ("1500", "40")], ids=str
)
def any_strategy(spark, request):
    config_keys = "spark.shoalmesh.broadcastRows", "spark.shoalmesh.taskRows"
    with session_settings(spark, dict(zip(config_keys, request.param))):
        yield


def random_boxes(seed: int) -> list[tuple]:
    """Generate boxes of varied sizes around the origin, many with edges on cell boundaries."""
    rng = np.random.default_rng(seed)
    corners = rng.integers(-8, 8, (150, 2)) * 2.0 ** rng.integers(-9, 3, (150, 1))
    sizes = rng.integers(0, 4, (150, 2)) * 2.0 ** rng.integers(-12, 4, (150, 1))
    extremes = [
        [-1e300, -1e300, 1e300, 1e300],
        [600, 600, 700, 700],
        [700, 0, 1e9, 600],
    ]
    return [
        (n, *box)
        for n, box in enumerate(np.c_[corners, corners + sizes].tolist() + extremes)
    ]


def boxes_intersect(a: tuple, b: tuple) -> bool:
    return a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]


@pytest.mark.usefixtures("any_strategy")
def test_grid_joins_return_each_pair_exactly_once(spark):
    left, right = random_boxes(1), random_boxes(2)
    left_df, right_df = table(spark, BOX_SCHEMA, left), table(spark, BOX_SCHEMA, right)
    points = right_df.selectExpr("id AS other_id", "xmin AS lon", "ymin AS lat")
    right_df = right_df.toDF(*(f"other_{name}" for name in right_df.columns))

    point_pairs = rows(join_points_to_boxes(points, left_df), "id", "other_id")
    box_pairs = rows(
        join_intersecting_boxes(left_df, BOUNDS, right_df, Box.named("other_")),
        "id",
        "other_id",
    )
    self_join_pairs = rows(
        self_join_intersecting_boxes(left_df, "id", "other_"), "id", "other_id"
    )

    assert point_pairs == [
        (a[0], b[0])
        for a in left
        for b in right
        if boxes_intersect(a, (*b[:3], *b[1:3]))
    ]
    assert box_pairs == [
        (a[0], b[0]) for a in left for b in right if boxes_intersect(a, b)
    ]
    assert sorted(map(sorted, self_join_pairs)) == [
        [a[0], b[0]] for a in left for b in left if a < b and boxes_intersect(a, b)
    ]


@pytest.mark.usefixtures("large_scale_strategies", "many_partitions")
def test_salting_distributes_hot_key_without_changing_result(spark):
    left = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS left_id")
    right = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS right_id"
    )

    joined = salted_join(left, right, ["key"])

    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined.distinct().count() == 2000 * 300 + 600
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.usefixtures("many_partitions")
def test_salting_distributes_duplicate_row_fanout_when_each_side_fits_one_task(spark):
    duplicates = spark.range(2000).selectExpr("id div 2000 AS key")

    with session_settings(spark, {"spark.shoalmesh.taskRows": "4000"}):
        joined = salted_join(duplicates, duplicates, ["key"])

    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) < 0.35 * sum(partition_sizes)
        and sum(partition_sizes) == 2000**2
    )


def test_multi_step_job_cleans_up_intermediate_tables(spark):
    @keeps_only_result
    def double_ids(n_rows):
        return materialize(materialize(spark.range(n_rows)).selectExpr("2 * id AS id"))

    with staging(spark) as staging_dir:
        assert rows(double_ids(2)) == [(0,), (2,)]
        assert Folder(spark, staging_dir).count("*") == 1
        assert Folder(spark, get_scratch_root(spark)).count("shoalmesh-staging-*") == 1


@pytest.mark.usefixtures("large_scale_strategies")
@pytest.mark.parametrize("n_rows, is_broadcast", [(20, True), (21, False)])
def test_broadcasts_only_tables_within_row_limit(spark, n_rows, is_broadcast):
    facts = spark.range(100)
    keys = spark.range(n_rows)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for joined in (
            lookup_join(facts, keys, ["id"]),
            sized_join(facts, 100, keys, n_rows, ["id"]),
        ):
            assert ("Broadcast" in physical_plan(joined)) == is_broadcast


@pytest.mark.usefixtures("large_scale_strategies")
@pytest.mark.parametrize("n_wanted, most_kept", [(20, 20), (200, 1200), (1000, 10_000)])
def test_prefilter_keeps_all_matches_with_bounded_false_positives(
    spark, n_wanted, most_kept
):
    facts = spark.range(10_000).selectExpr("id % 100 AS a", "id div 100 AS b")
    keys = facts.where(f"(a + 100 * b) % 7 = 0 AND a + 100 * b < {7 * n_wanted}")

    filtered = rows(prefilter_by_keys(facts, keys, n_wanted, ["a", "b"]))

    assert set(rows(keys)) <= set(filtered)
    assert n_wanted <= len(filtered) <= most_kept


@pytest.mark.usefixtures("large_scale_strategies")
def test_prefilter_falls_back_to_single_key_column_for_large_key_sets(spark):
    facts = spark.range(100_000).selectExpr(
        "id % 1000 AS node_id", "id div 1000 AS time_id"
    )

    filtered = prefilter_by_keys(
        facts, facts.where("time_id IN (3, 70)"), 2000, ["node_id", "time_id"]
    )

    assert filtered.count() == 2000


def test_key_range_filter_skips_gaps_and_is_pushed_down(spark):
    stored = materialize(spark.range(-500, 500))
    keys = [(-500,), (-498,), (0,), (499,)]

    filtered = stored.where(
        build_key_range_filter(table(spark, "id long", keys), "id", -500, 499)
    )

    assert rows(filtered) == [(-500,), (-499,), (-498,), (0,), (499,)]
    assert "LessThanOrEqual(id,-498)" in physical_plan(filtered)


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_contiguous_across_partitions(spark):
    ranked, count = assign_row_numbers(
        spark.range(5000).select(F.xxhash64("id").alias("key")), ["key"], "rank"
    )

    assert len(ranked.inputFiles()) > 1
    assert [rank for _, rank in rows(ranked)] == list(range(count)) == list(range(5000))


@pytest.mark.usefixtures("many_partitions", "any_strategy")
def test_percentiles_interpolate_in_groups_that_span_partitions(spark):
    hot_key_values = (
        np.random.default_rng(0).integers(0, 50, 3000).astype(float).tolist()
        + [7.0] * 2000
    )
    groups = {
        "hot": hot_key_values,
        "four": [1.0, 2.0, 3.0, 10.0, None],
        None: [5.0],
        "empty": [None],
    }
    values = table(
        spark, "key string, v double", [(k, v) for k, vs in groups.items() for v in vs]
    )

    percentiles = compute_exact_percentiles(
        values, ["key"], "v", {"half": 0.5, "most": 0.99}, {"n": F.count("*")}
    )

    assert_rows(
        percentiles,
        [
            ("hot", *np.quantile(hot_key_values, [0.5, 0.99]), 5000),
            ("four", 2.5, 9.79, 5),
            (None, 5.0, 5.0, 1),
            ("empty", None, None, 1),
        ],
    )


@pytest.mark.parametrize(
    "corner, cell", [(-256.0, 32.0), (114.0, 2.0**-21), (-8.0, 2.0**-3)]
)
def test_consecutive_cells_on_hilbert_curve_are_adjacent(spark, corner, cell):
    cells = [(x, y) for x in range(16) for y in range(16)]
    positions = [(corner + x * cell, corner + y * cell) for x, y in cells]

    indexed = with_hilbert_index(
        table(spark, "lon double, lat double", positions), "curve"
    )

    indexes = [index for _, _, index in rows(indexed)]
    path = [coords for _, coords in sorted(zip(indexes, cells))]
    assert {math.dist(p, q) for p, q in zip(path, path[1:])} == {1}


def test_preceding_max_propagates_across_blocks(spark):
    records = [
        (1, 0, 9),
        (1, 5, 3),
        (1, 2**30, 4),
        (1, 2**30 + 1, 20),
        (1, 2**50, 1),
        (2, 7, 1),
    ]
    values = table(spark, "key long, position long, v long", records)

    result = with_preceding_max(values, ["key"], "position", F.col("v"), "before")

    assert [row[-1] for row in rows(result)] == [None, 9, 9, 9, 20, None]


def test_staging_writes_under_scratch_root_and_cleans_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), staging(spark) as staging_dir:
        files = materialize(spark.range(3)).inputFiles()
        raise ZeroDivisionError

    assert staging_dir.startswith(get_scratch_root(spark))
    assert all(Path(staging_dir).name in file for file in files)
    assert not Path(staging_dir.removeprefix("file:")).exists()


def test_scratch_root_raises_on_cluster_without_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll

    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.shoalmesh.x": "1"}
    ):
        materialize(spark.range(1).select(F.current_timestamp().alias("now")))

    assert spark.conf.getAll == original_conf
