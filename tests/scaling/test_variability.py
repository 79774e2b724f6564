import pytest

from shoalmesh.operators.variability import compute_leading_modes
from tests.compare import rows


def test_iterations_do_not_shuffle_values_or_materialize_patterns(fields, written):
    patterns, _ = compute_leading_modes(fields)

    assert [value for (value,) in rows(patterns, "value")] == pytest.approx(
        [3000**-0.5] * 3000
    )
    assert sum(columns[:2] == ["node_id", "v0"] for columns, _ in written) == 1
    assert not any("SortMergeJoin [time_id" in plan for _, plan in written)
