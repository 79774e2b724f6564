from shoalmesh.operators.wave_series import compute_height_percentiles
from tests.compare import rows
from tests.scaling.tasks import max_rows_per_task


def test_percentiles_over_many_small_groups_bound_rows_per_task(fields):
    percentiles = compute_height_percentiles(fields)

    assert 4 * max_rows_per_task(percentiles) <= 1500
    assert rows(percentiles, "n_values", "hs_p50") == [(4, 1.5)] * 3000
