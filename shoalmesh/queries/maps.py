"""Queries that prepare the mesh for map rendering."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.jobs import exports
from shoalmesh.operators import tiling
from shoalmesh.operators.reports import stacked
from shoalmesh.plans.scratch import resolve_output_dir
from shoalmesh.queries.shared_sql import TRIANGLES_CTE
from shoalmesh.sources.inputs import read_input, read_mesh


def export_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export nodes and faces as WKT layers and return the features as read back from storage."""
    layers = exports.export_layers(
        read_mesh(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    features = {
        "nodes": layers.nodes.selectExpr("node_id AS feature_id", "wkt"),
        "mesh_faces": layers.faces.selectExpr("face_id AS feature_id", "wkt"),
    }
    return stacked(features, "layer")


EXPORT_MAP_LAYERS_SQL = f"""
    WITH {TRIANGLES_CTE}
    SELECT 'nodes' AS layer, node_id AS feature_id, printf('POINT(%.7f %.7f)', lon, lat) AS wkt
    FROM mesh_nodes
    UNION ALL
    SELECT 'mesh_faces', face_id, printf('POLYGON((%.7f %.7f,%.7f %.7f,%.7f %.7f,%.7f %.7f))',
                                         xa, ya, xb, yb, xc, yc, xa, ya)
    FROM triangles
"""


def node_density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes per grid cell at zoom levels 0 to 10."""
    return tiling.build_density_pyramid(read_input(spark, data_dir, "mesh_nodes"))


NODE_DENSITY_PYRAMID_SQL = """
    SELECT zoom::INT AS zoom, floor(lon * 2 ** zoom)::BIGINT AS cell_x,
           floor(lat * 2 ** zoom)::BIGINT AS cell_y,
           count(*) AS n_nodes, avg(lon) AS mean_lon, avg(lat) AS mean_lat
    FROM (SELECT *, unnest(range(11)) AS zoom FROM mesh_nodes) GROUP BY ALL
"""


def balanced_spatial_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node to one of 64 spatially compact tiles with balanced node counts."""
    return tiling.assign_balanced_tiles(read_input(spark, data_dir, "mesh_nodes"))


BALANCED_SPATIAL_TILES_SQL = (
    "WITH level0 AS (SELECT *, 1::BIGINT AS tile FROM mesh_nodes)"
    + "".join(
        f""", level{depth + 1} AS (
            SELECT node_id, lon, lat, if(n < 2, tile, 2 * tile + (
                row_number() OVER (PARTITION BY tile ORDER BY along, node_id) > ceil(n / 2))::INT
            ) AS tile
            FROM (SELECT *, count(*) OVER w AS n,
                         if(max(lon) OVER w - min(lon) OVER w >= max(lat) OVER w - min(lat) OVER w,
                            lon, lat) AS along
                  FROM level{depth} WINDOW w AS (PARTITION BY tile)))"""
        for depth in range(6)
    )
    + " SELECT node_id, tile AS tile_no, count(*) OVER (PARTITION BY tile) AS tile_size FROM level6"
)


def sample_nodes_for_map(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 20 nodes per 1/16-degree cell, with weights that preserve counts."""
    return tiling.sample_per_cell(read_input(spark, data_dir, "mesh_nodes"), seed=seed)


def simplify_mesh_for_map(
    spark: SparkSession,
    data_dir: str,
    spacing_deg: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a valid simplified mesh that preserves coastlines; return its faces and vertices."""
    mesh = read_mesh(spark, data_dir)
    return exports.export_overview(
        mesh, spacing_deg, resolve_output_dir(spark, output_dir)
    ).faces
