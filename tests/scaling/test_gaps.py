import pytest

from shoalmesh.operators.fields import get_timestamped_values
from shoalmesh.operators.wave_series import find_time_gaps
from shoalmesh.session import session_settings
from tests.compare import rows
from tests.scaling.tasks import max_rows_per_task


@pytest.mark.parametrize("broadcast_rows", ["3", "4"], ids=["long axis", "short axis"])
def test_gap_detection_bounds_rows_per_task(spark, fields, times, broadcast_rows):
    with session_settings(spark, {"spark.shoalmesh.broadcastRows": broadcast_rows}):
        gaps = find_time_gaps(get_timestamped_values(fields, times))

    assert max_rows_per_task(gaps) <= 1000
    assert rows(gaps, "missing_hours") == [(366 * 24 - 1,)] * 9000
