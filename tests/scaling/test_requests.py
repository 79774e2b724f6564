import re

from shoalmesh.operators.requests import compute_request_statistics
from tests.builders import table
from tests.compare import assert_rows

BOX_SCHEMA = (
    "box_id long, xmin double, ymin double, xmax double, ymax double, "
    "time_from timestamp, time_to timestamp"
)


def test_aggregates_only_requested_tiles_in_bounded_tasks(
    spark, fields, nodes, times, written
):
    boxes = table(spark, BOX_SCHEMA, [(1, 0.0, 0.0, 39.0, 29.0)])

    stats = compute_request_statistics(boxes, nodes, fields.join(times, "time_id"))

    assert_rows(stats, [(1, 1200, 4800, 1.5, 3.0)])
    (plan,) = (plan for columns, plan in written if {"xmin", "at_us"} <= set(columns))
    assert re.search(r"BroadcastHashJoin \[level.*LeftSemi", plan)
    partition_counts = re.findall(
        r"hashpartitioning\((?:level|place).*, (\d+)\), REPARTITION", plan
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 12
