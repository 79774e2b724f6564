from shoalmesh.operators.fields import get_timestamped_values
from shoalmesh.operators.wave_series import compute_height_trends
from tests.compare import physical_plan, rows
from tests.scaling.tasks import max_rows_per_task


def test_trends_reuse_node_partitioning_and_bound_rows_per_task(fields, times):
    trends = compute_height_trends(get_timestamped_values(fields, times))

    assert physical_plan(trends, "simple").count("Exchange hashpartitioning") == 1
    assert 4 * max_rows_per_task(trends) <= 1000
    assert rows(trends) == [(node, 4, 6, 1.0, 1.0, 6) for node in range(3000)]
