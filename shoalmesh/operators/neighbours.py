"""Join the values of neighbouring nodes at the same time step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.plans.scratch import materialize_with_count

# A node in a well-formed mesh has about six neighbours. Nodes above this degree are treated as hubs.
_MAX_DEGREE = 32


def join_adjacent_values(
    arcs: DataFrame, node_values: DataFrame, neighbour_values: DataFrame
) -> DataFrame:
    """Join `node_values` to `neighbour_values` across each arc, matching on time_id.

    `arcs` is a materialized table of distinct (node_id, neighbour) pairs. `node_values` has a node_id
    column and `neighbour_values` a neighbour column. Arcs are joined on their source node first. The
    join order is reversed for hubs, whose whole time series would otherwise be repeated per neighbour.
    """

    def join_endpoints(
        arc_subset: DataFrame, first_key: str, second_key: str
    ) -> DataFrame:
        tables = {"node_id": node_values, "neighbour": neighbour_values}
        return arc_subset.join(tables[first_key], first_key).join(
            tables[second_key], ["time_id", second_key]
        )

    degrees = arcs.groupBy("node_id").count()
    hubs, n_hubs = materialize_with_count(degrees.where(F.col("count") > _MAX_DEGREE))
    if not n_hubs:
        return join_endpoints(arcs, "node_id", "neighbour")
    non_hub_pairs = join_endpoints(
        arcs.join(hubs, "node_id", "left_anti"), "node_id", "neighbour"
    )
    hub_pairs = join_endpoints(
        arcs.join(hubs, "node_id", "left_semi"), "neighbour", "node_id"
    )
    return non_hub_pairs.unionByName(hub_pairs)
