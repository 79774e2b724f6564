"""Connected components of the mesh: the open sea, separate basins and isolated lagoons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import extent
from shoalmesh.operators.components import connected_components
from shoalmesh.operators.mesh import has_distinct_vertices
from shoalmesh.operators.topology import is_boundary, compute_edge_metrics
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.scratch import materialize


def label_nodes(nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Label each node with its component's id and size. An isolated node is its own component."""
    # Two edges are enough to connect all three vertices of a triangle.
    edges = faces.where(has_distinct_vertices()).selectExpr(
        "stack(2, node_a, node_b, node_a, node_c) AS (node_lo, node_hi)"
    )
    labels = materialize(connected_components(edges))
    component_sizes = labels.groupBy("component_id").agg(
        F.count("*").alias("component_size")
    )
    return nodes.join(
        lookup_join(labels, component_sizes, ["component_id"]), "node_id", "left"
    ).select(
        "node_id",
        F.coalesce("component_id", "node_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def summarize_components(nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Return counts, area, coastline length and extent for each component that has faces.

    Area is in square degrees and coastline length in metres. `n_outlines` counts the component's
    separate coastlines: the outer one and those of its islands.
    """
    edges = materialize(compute_edge_metrics(nodes, faces))
    # Attribute each edge and outline to its minimum node id, so it is counted once.
    node_totals = edges.groupBy(F.col("node_lo").alias("node_id")).agg(
        F.sum("n_faces").alias("n_sides"),
        F.sum("area").alias("area"),
        F.sum(F.when(is_boundary(), F.col("length_m")).otherwise(0.0)).alias("coast_m"),
    )
    outlines = connected_components(edges.where(is_boundary())).toDF(
        "node_id", "outline_id"
    )
    return (
        connected_components(edges)
        .join(nodes, "node_id")
        .join(node_totals, "node_id", "left")
        .join(outlines.where("node_id = outline_id"), "node_id", "left")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("n_nodes"),
            F.expr("sum(n_sides) div 3").alias("n_faces"),
            F.count("outline_id").alias("n_outlines"),
            (F.sum("area") / 3).alias("area"),
            F.sum("coast_m").alias("coast_m"),
            *extent("lon", "lat").aliased(),
        )
    )
