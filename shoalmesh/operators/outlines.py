"""Trace coastlines and island outlines from the mesh's boundary edges."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.operators.components import connected_components
from shoalmesh.operators.topology import (
    EDGE_KEY,
    to_directed_edges,
    build_edges,
    is_boundary,
)
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.limits import compute_task_count
from shoalmesh.plans.scratch import materialize, materialize_with_count
from shoalmesh.plans.tasks import map_partition_arrays

_WALK_SCHEMA = "path_id long, total long, node_id long, head long, tail long, offset long, span long"


def trace_outlines(faces: DataFrame) -> DataFrame:
    """Return each boundary node with its outline's id (minimum node id) and size, and its ring position.

    `ring_pos` counts from the minimum node id towards that node's lower-id neighbour. It is null
    for outlines that branch or are not closed.
    """
    boundary_edges = materialize(
        build_edges(faces).where(is_boundary()).select(*EDGE_KEY)
    )
    boundary_nodes = materialize(
        to_directed_edges(boundary_edges)
        .groupBy("node_id")
        .agg(
            F.count("*").alias("degree"),
            F.min("neighbour").alias("lower"),
            F.max("neighbour").alias("higher"),
        )
        .join(
            connected_components(boundary_edges).toDF("node_id", "outline_id"),
            "node_id",
        )
    )
    outlines = boundary_nodes.groupBy("outline_id").agg(
        F.count("*").alias("outline_size"),
        F.every(F.col("degree") == 2).alias("is_ring"),
    )
    boundary_nodes = lookup_join(boundary_nodes, outlines, ["outline_id"])

    # Turn each ring into a path by dropping the edge from its minimum node to that node's higher neighbour.
    segments = (
        boundary_nodes.where("is_ring")
        .withColumn("neighbour", F.explode(F.array("lower", "higher")))
        .where(
            "node_id < neighbour AND NOT (node_id = outline_id AND neighbour = higher)"
        )
        .selectExpr(
            "outline_id AS path_id",
            "outline_size - 1 AS total",
            "node_id AS head",
            "neighbour AS tail",
            "1L AS span",
        )
    )
    return boundary_nodes.join(_rank_path_nodes(segments), "node_id", "left").select(
        "node_id", "outline_id", "outline_size", F.col("steps").alias("ring_pos")
    )


def _rank_path_nodes(segments: DataFrame, depth: int = 0) -> DataFrame:
    """Rank the nodes of disjoint paths by their `steps` from the endpoint with the lower id.

    Each row is a segment of `span` steps from `head` to `tail`, on a path of `total` steps. Each task
    merges its segments into longer chains. The endpoints of incomplete chains are ranked recursively
    and then used to rank the interior nodes, so a coastline does not have to fit in one task.
    """
    segments, n_segments = materialize_with_count(segments)
    n_tasks = compute_task_count(segments.sparkSession, n_segments)
    # Partition each segment by a pseudo-random endpoint, so a constant fraction merges at every level.
    endpoint = F.expr(f"if(xxhash64(head, tail, {depth}) < 0, head, tail)")
    partitioned = segments.repartitionByRange(n_tasks, "path_id", endpoint)
    chains = materialize(
        map_partition_arrays(partitioned, _traverse_chains, _WALK_SCHEMA)
    )
    complete_ranks = chains.where("span = total").selectExpr(
        "node_id", "offset AS steps"
    )
    if n_tasks == 1:
        return complete_ranks

    partial_chains = chains.where("span < total")
    endpoint_ranks = _rank_path_nodes(
        partial_chains.where("node_id = head").select(segments.columns), depth + 1
    )
    interior_ranks = (
        partial_chains.where("node_id NOT IN (head, tail)")
        .join(endpoint_ranks.toDF("head", "at_head"), "head")
        .join(endpoint_ranks.toDF("tail", "at_tail"), "tail")
        .selectExpr(
            "node_id", "at_head + if(at_tail > at_head, offset, -offset) AS steps"
        )
    )
    return materialize(
        complete_ranks.unionByName(endpoint_ranks).unionByName(interior_ranks)
    )


def _traverse_chains(*columns: np.ndarray) -> np.ndarray:
    """Traverse each chain of segments in a partition, starting from its lower-id endpoint."""
    adjacency, path_by_node = defaultdict(dict), {}
    for path_id, total, head, tail, span in zip(
        *(column.tolist() for column in columns)
    ):
        adjacency[head][tail] = adjacency[tail][head] = span
        path_by_node[head] = path_by_node[tail] = (path_id, total)

    rows = []
    for head in sorted(
        node for node, neighbours in adjacency.items() if len(neighbours) == 1
    ):
        node, offset, chain = head, 0, [(head, 0)]
        while adjacency[node]:
            next_node, span = adjacency[node].popitem()
            del adjacency[next_node][node]
            node, offset = next_node, offset + span
            chain.append((node, offset))
        if offset:
            rows += [
                (*path_by_node[head], node_id, head, node, node_offset, offset)
                for node_id, node_offset in chain
            ]
    return np.array(rows, dtype=np.int64).T
