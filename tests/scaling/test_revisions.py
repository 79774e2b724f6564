from shoalmesh.operators.fields import get_valid_values
from tests.compare import physical_plan
from tests.scaling.tasks import max_rows_per_task


def test_revisions_are_deduplicated_only_in_bounded_tasks(fields):
    values = get_valid_values(fields.union(fields))

    assert values.count() == 12_000
    assert max_rows_per_task(values) <= 1000
    assert "Aggregate" not in physical_plan(values, "simple").rpartition("Exchange")[2]
