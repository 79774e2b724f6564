"""Queries on user-defined polygon zones."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.operators.fields import get_timestamped_values
from shoalmesh.operators.wave_areas import compute_zone_daily_stats
from shoalmesh.operators.zones import ZoneIndex
from shoalmesh.queries.shared_sql import WAVE_VALUES_CTE, to_utc_sql, zone_members_ctes
from shoalmesh.sources.inputs import read_inputs


def nodes_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes inside each valid zone or on its boundary."""
    zones, nodes = read_inputs(spark, data_dir, "sea_zones", "mesh_nodes")
    return ZoneIndex(zones).holding(nodes).select("zone_id", "node_id")


NODES_IN_ZONES_SQL = (
    f"WITH {zone_members_ctes('mesh_nodes', 'node_id')} SELECT * FROM members"
)


def zone_daily_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave height statistics per zone and UTC day."""
    zones, nodes = read_inputs(spark, data_dir, "sea_zones", "mesh_nodes")
    values = get_timestamped_values(
        *read_inputs(spark, data_dir, "wave_fields", "time_steps")
    )
    return compute_zone_daily_stats(zones, nodes, values)


ZONE_DAILY_WAVES_SQL = f"""
    WITH {zone_members_ctes("mesh_nodes", "node_id")}, {WAVE_VALUES_CTE}
    SELECT zone_id, {to_utc_sql("time_utc")}::DATE AS day_utc, count(DISTINCT node_id) AS n_nodes,
           count(*) AS n_values, avg(hs) AS mean_hs, max(hs) AS max_hs,
           first(node_id ORDER BY hs DESC, node_id) AS peak_node_id
    FROM members JOIN timed USING (node_id) GROUP BY ALL
"""
