"""Statistics of valid wave values by zone, grid cell and time step."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions.instants import utc_date
from shoalmesh.operators.zones import ZoneIndex, deduplicate_shapes


def compute_zone_daily_stats(
    zones: DataFrame, nodes: DataFrame, values: DataFrame
) -> DataFrame:
    """Compute the count, mean and maximum of hs, and the peak node, per zone and UTC day.

    Values are pre-aggregated per node and day before the join fans them out to overlapping zones.
    Polygons are deduplicated, so one shared by several zones is processed only once.
    """
    shapes, zone_to_shape = deduplicate_shapes(zones)
    shape_nodes = ZoneIndex(shapes).holding(nodes.select("node_id", "lon", "lat"))
    shape_stats = (
        values.groupBy("node_id", utc_date("time_utc").alias("day_utc"))
        .agg(
            F.count("*").alias("n"),
            F.sum("hs").alias("total"),
            F.max("hs").alias("peak"),
        )
        .join(shape_nodes.selectExpr("zone_id AS shape_id", "node_id"), "node_id")
        .groupBy("shape_id", "day_utc")
        .agg(
            F.count("*").alias("n_nodes"),
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("mean_hs"),
            F.max("peak").alias("max_hs"),
            F.min(F.struct(-F.col("peak"), "node_id"))["node_id"].alias("peak_node_id"),
        )
    )
    return zone_to_shape.join(shape_stats, "shape_id").drop("shape_id")


def build_sea_state_table(values: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a joint histogram of height (0.5 m), period (1 s) and direction per one-degree cell.

    Direction is binned into eight sectors, with sector 0 centred on north.
    """
    bin_counts = (
        values.dropna(subset=["tp", "dir_deg"])
        .join(nodes.select("node_id", "lon", "lat"), "node_id")
        .groupBy(
            F.floor("lon").alias("cell_x"),
            F.floor("lat").alias("cell_y"),
            F.floor(F.col("hs") / 0.5).alias("hs_bin"),
            F.floor("tp").alias("tp_bin"),
            (F.floor((F.col("dir_deg") + 22.5) / 45) % 8).cast("int").alias("sector"),
        )
        .agg(F.count("*").alias("n_values"))
    )
    cell_total = F.sum("n_values").over(Window.partitionBy("cell_x", "cell_y"))
    return bin_counts.withColumn("cell_share", F.col("n_values") / cell_total)


def get_top_nodes_by_height(
    values: DataFrame, nodes: DataFrame, times: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` nodes by hs for each time step, breaking ties by lowest node id.

    Spark keeps only each task's top rows per step before the shuffle, so a step that covers the
    whole mesh does not become a hot key.
    """
    rank_window = Window.partitionBy("time_id").orderBy(F.desc("hs"), "node_id")
    return (
        values.join(nodes.select("node_id", "lon", "lat"), "node_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(times, "time_id")
        .select("time_id", "place", "time_utc", "node_id", "lon", "lat", "hs")
    )
