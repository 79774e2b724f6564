"""Tests that operators that shuffle packed records return the same rows after shuffle data loss."""

import pytest

from shoalmesh.llm import queries
from tests.compare import assert_same_table
from tests.faults import losing_shuffles


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.language_model_scores,
    ],
)
def test_query_result_is_unchanged_after_shuffle_loss(spark, given_tables, query):
    folder = str(given_tables / "sf0.01")
    expected = query(spark, folder).toArrow()

    with losing_shuffles(spark):
        actual = query(spark, folder).toArrow()

    assert_same_table(actual, expected)
