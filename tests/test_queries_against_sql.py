"""Compare every query that has a SQL equivalent with the DuckDB result."""

import pytest

from shoalmesh.queries.catalog import QUERIES, get_equivalent_sql
from tests.compare import assert_same_table, run_sql

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


@pytest.mark.parametrize("name", [name for name in QUERIES if get_equivalent_sql(name)])
def test_query_matches_equivalent_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)

    assert_same_table(result.toArrow(), run_sql(data_dir, get_equivalent_sql(name)))


@pytest.mark.usefixtures("large_scale_strategies")
@pytest.mark.parametrize(
    "name",
    [
        "box_method_counts",
        "box_method_disagreements",
        "box_face_join",
        "box_mesh_area",
        "interpolate_at_observations",
        "wave_height_contours",
        "overlapping_faces",
        "nodes_in_zones",
        "nearest_nodes",
        "balanced_spatial_tiles",
        "node_wave_percentiles",
        "timing_summary",
    ],
)
def test_large_scale_strategies_match_equivalent_sql(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)

    assert_same_table(result.toArrow(), run_sql(awkward_dir, get_equivalent_sql(name)))
