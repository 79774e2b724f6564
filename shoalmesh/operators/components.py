"""Connected components by iterative graph contraction.

Label propagation needs one iteration per edge of the longest path, which means thousands on a
coastal mesh. Instead, each task contracts the components within its own partition, and only the
edges between those local components carry over to the next iteration. The graph shrinks
geometrically; with spatially ordered ids, two iterations are enough.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.operators.topology import EDGE_KEY, to_directed_edges
from shoalmesh.plans.limits import compute_task_count
from shoalmesh.plans.scratch import materialize, materialize_with_count
from shoalmesh.plans.tasks import build_dense_index, map_partition_arrays


def connected_components(edges: DataFrame, scope: str | None = None) -> DataFrame:
    """Label each node in `edges` (node_lo, node_hi) with the minimum node id in its component.

    Returns node_id and component_id. `scope` names an integer column that splits the edges into
    independent graphs, such as one per time step; it is included in the output.
    """
    scope_column = (F.col(scope) if scope else F.lit(0)).cast("long").alias("scope")
    arcs = edges.select(scope_column, *EDGE_KEY).toDF("scope", "node_id", "neighbour")
    labels = _find_component_roots(arcs).withColumnRenamed("root", "component_id")
    return labels.withColumnRenamed("scope", scope) if scope else labels.drop("scope")


def label_local_components(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Label nodes 0..n-1 with their component's minimum index, given an in-memory (2, m) edge array."""
    parent = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _find_component_roots(arcs: DataFrame) -> DataFrame:
    """Return each node in `arcs` (scope, node_id, neighbour) with its component's minimum id as `root`."""
    arcs, n_arcs = materialize_with_count(arcs)
    n_tasks = compute_task_count(arcs.sparkSession, n_arcs)
    if n_tasks == 1:
        return _contract_partitions(arcs.coalesce(1))
    local_roots = _contract_partitions(arcs.repartitionByRange(n_tasks, *arcs.columns))

    # A node has at most one row per partition. If its roots differ, those local components must merge.
    min_root = F.min("root").over(Window.partitionBy("scope", "node_id"))
    root_edges = local_roots.select(
        "scope", min_root.alias("node_lo"), F.col("root").alias("node_hi")
    )
    # Emitting both directions co-locates a local component's edges, so every iteration shrinks the graph.
    merged_roots = _find_component_roots(
        to_directed_edges(root_edges.where("node_lo != node_hi").distinct())
    )
    return (
        local_roots.groupBy("scope", "node_id")
        .agg(F.min("root").alias("root"))
        .join(
            merged_roots.toDF("scope", "root", "merged_root"), ["scope", "root"], "left"
        )
        .select("scope", "node_id", F.coalesce("merged_root", "root").alias("root"))
    )


def _contract_partitions(arcs: DataFrame) -> DataFrame:
    return materialize(
        map_partition_arrays(
            arcs, _find_local_roots, "scope long, node_id long, root long"
        )
    )


def _find_local_roots(
    scope: np.ndarray, node: np.ndarray, neighbour: np.ndarray
) -> list[np.ndarray]:
    """Return each node in a partition with the minimum node id of its partition-local component."""
    scopes, ids, indices = build_dense_index(
        np.tile(scope, 2), np.concatenate([node, neighbour])
    )
    return [scopes, ids, ids[label_local_components(len(ids), indices.reshape(2, -1))]]
