"""Verify that jobs return the same rows when shuffle output is lost mid-run."""

import pytest
from pyspark.sql import functions as F

from shoalmesh.plans.joins import salted_join
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize_with_count
from shoalmesh.queries import mesh, ranges
from shoalmesh.session import session_settings
from tests.compare import assert_same_table, rows
from tests.faults import losing_shuffles

LARGE_ROW_COUNT = 1_000_000


def test_row_numbers_and_counts_are_exact_after_shuffle_loss(spark):
    keys = (
        spark.range(LARGE_ROW_COUNT)
        .selectExpr(f"id * 7919 % {LARGE_ROW_COUNT} AS key")
        .distinct()
    )

    with losing_shuffles(spark):
        _, n_written = materialize_with_count(keys)
        ranked, n_ranked = assign_row_numbers(keys, ["key"], "rank")

    assert (
        n_written == n_ranked == ranked.where("rank = key").count() == LARGE_ROW_COUNT
    )


def test_salted_join_emits_each_pair_once_after_shuffle_loss(spark):
    left = (
        spark.range(LARGE_ROW_COUNT)
        .selectExpr("0L AS key", "id AS number")
        .repartition("number")
    )
    right = spark.range(3).selectExpr("0L AS key", "id AS partner")

    with session_settings(
        spark, {"spark.shoalmesh.taskRows": "10000"}
    ), losing_shuffles(spark):
        pairs, _ = materialize_with_count(salted_join(left, right, ["key"]))

    counts = pairs.groupBy("partner").agg(F.count("*"), F.count_distinct("number"))
    assert rows(counts) == [
        (partner, LARGE_ROW_COUNT, LARGE_ROW_COUNT) for partner in range(3)
    ]


@pytest.mark.parametrize("query", [mesh.mesh_components, ranges.box_method_counts])
def test_query_result_is_unchanged_after_shuffle_loss(spark, given_tables, query):
    input_dir = str(given_tables / "sf0.1")
    expected = query(spark, input_dir).toArrow()

    with losing_shuffles(spark):
        actual = query(spark, input_dir).toArrow()

    assert_same_table(actual, expected)
